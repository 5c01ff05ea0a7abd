"""Synthetic annotated sentences for training the default model without real PII.

All values are randomly generated. Similar-looking non-PII numbers appear in the same positions,
and the surrounding words are random, so the model has to learn from a span's format and its cues.
"""

import string
from collections.abc import Iterator
from random import Random

from legible.llm.pii.patterns import Span, iban_mod97, passes_luhn

# Entity templates with their cues; «» delimits the entity. Wildcards: # is a digit, ^ an uppercase
# letter, ~ a hexadecimal digit, * an uppercase letter or digit, and ? any letter or digit.
# Placeholders in braces are filled by _PlaceholderGenerator.
_ENTITY_TEMPLATES = {
    "email": (
        "«{word}@{word}.{domain}»",
        "«{word}.{word}@{word}.{domain}»",
        "«{word}.{number}@{word}#.{word}.{domain}»",
        "«{word} [at] {word} [dot] {domain}»",
        "«{word}.{word} [at] {word}.{domain}»",
        "«{word} (at) {word} (dot) {domain}»",
        "«{word}(at){word}.{domain}»",
        "«{word} [AT] {word} [DOT] {domain}»",
        "«{word} [AT] {word}.{domain}»",
        "«{word}.{word} [AT] {word}.{domain}»",
        "«{word} (AT) {word} (DOT) {domain}»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»",
        "«2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~»",
        "«fe80::~~~~:~~~~:~~~~:~~~~»",
    ),
    "card": ("«{card}»", "«{spaced_card}»", "«{dashed_card}»"),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«0# ## ## ## ##»",
        "{phone_cue} «0### ### ####»",
        "{phone_cue} «### ### ####»",
    ),
    "iban": ("«{iban}»", "«{spaced_iban}»"),
    "national_id": ("«###-##-####»", "SSN: «#########»", "passport number «^########»"),
    "secret": (
        "{secret_cue}=«{token}»",
        '{secret_cue} = "«{token}»"',
        "{secret_cue}: «{token}»",
        "{secret_cue}=«{word}##»",
        "{secret_cue}=«{letters}»",
        "«AKIA****************»",
        "«AKIA^^^^^^^^^^^^^^^^»",
        "«ghp_????????????????????????????????????»",
        "«sk-????????????????????????????????»",
    ),
    "person": (
        "{title} «{name}»",
        "{title} «{name} {name}»",
        "{name_cue} «{name} {name}»",
    ),
    "address": ("«{number} {name} {street}»", "«{number} {name} {name} {street}»"),
}

# Negative examples: text that contains anchors but no PII.
_NEGATIVE_TEMPLATES = (
    *(
        "{number}",
        "{number} {number}",
        "{number} {name}",
        "{number} {name} {name}",
        "19##",
        "20##",
    ),
    *(
        "#.#",
        "#.##.#",
        "v#.#",
        "Version #.#",
        "version #",
        "^^ ^^-^^ #.#",
        "##%",
        "$#,###.##",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
        "pp. ###-###",
        "(19##)",
    ),
    *(
        "order #########",
        "ISBN 978-#-###-#####-#",
        "^^-####",
        "{word}#",
        "{word}_##",
        "^#",
        "#^",
    ),
    *(
        "commit ~~~~~~~",
        "sha1 {hash}",
        "{not_a_card}",
        "{not_a_card}",
        "@{word}",
        "{number} @ $#",
    ),
    *(
        "9##.{octet}.{octet}.{octet}",
        "{octet}.{octet}.4##.{octet}",
        "# ## ### ## #",
        "### ###",
    ),
    *(
        "Dear Customer,",
        "Dear Sir,",
        "token: {word}",
        "secret: {word}",
        "+#",
        "+##.#",
        "#x#",
    ),
    *(
        "{name} # {name} {name}",
        "# The {name}",
        "## {name} {name} {name}",
        "{spaced_non_card}",
    ),
    *("{long_word}", "{long_capitals}", "{camel_case}", "MS {name}", "DEAR CUSTOMER,"),
    *("^^^ {long_capitals} ^^^^", "^^^^! {long_capitals}!", "({long_capitals})"),
    *("{long_capitals}: {name}", "{long_capitals} {long_capitals}"),
)

# Values for the placeholders above and for the filler text between templates.
_PLACEHOLDER_VALUES = {
    "domain": ("com", "org", "net", "edu", "de", "fr", "es"),
    "phone_cue": ("Tel.", "tel:", "Phone:", "call", "fax"),
    "secret_cue": (
        *("password", "Password", "passwd", "secret", "token", "api_key", "access_key"),
        *("PASSWORD", "TOKEN", "API_KEY"),
    ),
    "title": (
        "Mr",
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr",
        "Dr.",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
    ),
    "name_cue": ("Dear", "Name:", "my name is", "her name is", "his name is"),
    "street": (
        "Street",
        "Road",
        "Avenue",
        "Lane",
        "Drive",
        "Boulevard",
        "St",
        "Rd",
        "Ave",
    ),
    "common": (
        "the",
        "of",
        "and",
        "to",
        "in",
        "is",
        "at",
        "for",
        "on",
        "de",
        "la",
        "der",
        "und",
    ),
}

# Country code, then the number of letters and of digits in the account number.
_IBAN_FORMATS = (("DE", 0, 18), ("ES", 0, 20), ("GB", 4, 14), ("NL", 4, 10))

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences containing one or two entities or hard negatives, with their entity spans."""
    generator = _PlaceholderGenerator(seed)
    for _ in range(count):
        text, spans = generator.prose(), []
        for _ in range(generator.choice((1, 1, 2))):
            kind = generator.choice(
                [*_ENTITY_TEMPLATES, "secret", "phone", *[None] * 8]
            )
            rendered = generator.fill(
                generator.choice(_ENTITY_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))
            )
            if kind:
                start = rendered.index("«")
                end = rendered.index("»") - 1
                spans.append(Span(kind, len(text) + start, len(text) + end))
            text += rendered.replace("«", "").replace("»", "")
            text += generator.choice((" ", " ", " ", ", ", ". ")) + generator.prose(
                kind == "person"
            )
        yield text, spans


class _PlaceholderGenerator(Random):
    """Generates random values for template placeholders."""

    def __getitem__(self, name: str) -> str:
        return (
            self.choice(_PLACEHOLDER_VALUES[name])
            if name in _PLACEHOLDER_VALUES
            else getattr(self, f"_{name}")()
        )

    def fill(self, template: str) -> str:
        chars = (
            self.choice(_ALPHABETS[char]) if char in _ALPHABETS else char
            for char in template
        )
        return "".join(chars).format_map(self)

    def prose(self, after_name: bool = False) -> str:
        """Generate up to four filler words. After a name, prepend a stop word to mark its end."""
        templates = (
            "{word} ",
            "{word} ",
            "{common} ",
            "{common} ",
            "{word}, ",
            "{word}. ",
            "{name} ",
        )
        sampled = self.choices(templates, k=self.choice((0, 1, 2, 3, 3, 4)))
        return self.fill("".join(["{common} "] * after_name + sampled))

    def _word(self) -> str:
        length = self.randint(2, self.choice((7, 14)))
        return "".join(self.choices("aaeeiioubcdfghklmnprstvw", k=length))

    def _name(self) -> str:
        return self._word().capitalize()

    def _long_word(self) -> str:
        return self.fill("{word}" * 20)[: self.randint(32, 40)]

    def _long_capitals(self) -> str:
        return self._long_word()[: self.randint(16, 24)].upper()

    def _camel_case(self) -> str:
        return self.fill("{name}" * 20)[: self.randint(32, 40)]

    def _letters(self) -> str:
        alphabet = self.choice((string.ascii_lowercase, string.ascii_letters))
        return "".join(self.choices(alphabet, k=self.randint(8, 32)))

    def _number(self) -> str:
        return str(self.randrange(1, 10 ** self.randint(1, 4)))

    def _octet(self) -> str:
        return str(self.randrange(256))

    def _hash(self) -> str:
        return self.fill("~" * 40)

    def _token(self) -> str:
        return self.fill(self.choice("~~?") * self.randint(10, 44))

    def _card(self, valid: bool = True) -> str:
        body = self.choice("345") + self.fill("#" * 14)
        return self.choice(
            [body + d for d in string.digits if passes_luhn(body + d) == valid]
        )

    def _not_a_card(self) -> str:
        return self._card(valid=False)

    def _spaced_card(self) -> str:
        return _format_groups_of_four(self._card())

    def _spaced_non_card(self) -> str:
        return _format_groups_of_four(self._not_a_card())

    def _dashed_card(self) -> str:
        return self._spaced_card().replace(" ", "-")

    def _iban(self) -> str:
        country, num_letters, num_digits = self.choice(_IBAN_FORMATS)
        account = self.fill("^" * num_letters + "#" * num_digits)
        return f"{country}{98 - iban_mod97(f'{country}00{account}'):02d}{account}"

    def _spaced_iban(self) -> str:
        return _format_groups_of_four(self._iban())


def _format_groups_of_four(chars: str) -> str:
    return " ".join(chars[start : start + 4] for start in range(0, len(chars), 4))
