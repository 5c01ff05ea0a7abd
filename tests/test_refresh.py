from dataclasses import replace
from pathlib import Path

import pytest

from legible.conventions import JOURNAL, MANIFEST, MAPPING
from legible.frames import map_parallel
from legible.functions.text import column
from legible.jobs.journal import STAGES, JournalEntry
from legible.jobs.refresh import Refresh, collect_table_stats, publish, refresh
from legible.jobs.stages import Stages, build_ingestion_report
from legible.operators.display import LABEL_SOURCE
from legible.settings import Settings
from legible.sources.stores import (
    CatalogStore,
    FolderStore,
    FrameSource,
    MissingTableError,
)
from tests.examples import (
    HELPDESK_SETTINGS,
    make_helpdesk_export,
    expect,
    frame,
    rows,
    measure_rows_read,
)

EXPECTED_REPORT = expect(
    ("metadata", "sys_db_object", 5, None, None),
    ("metadata", "sys_dictionary", 12, None, None),
    ("manifest", MANIFEST, 4, None, None),
    ("ingest", "ticket", 3, None, None),
    ("ingest", "person", 2, None, None),
    ("ingest", "badge", 1, None, None),
    ("mapping", MAPPING, 4, None, None),
    ("display", "ticket_display", 3, 2, 4),
    ("display", "person_display", 2, 1, 1),
)


class SpyStore(FolderStore):
    """Record table writes. For the ``dies_in`` table, write it empty and then raise OSError."""

    def __init__(self, destination: FolderStore, dies_in: str | None = None) -> None:
        super().__init__(destination.spark, destination.location)
        self.dies_in = dies_in
        self.written = set()

    def write(self, name, df, **options):
        if name == self.dies_in:
            super().write(name, df.limit(0))
            raise OSError("made-up failure")
        self.written.add(name)
        return super().write(name, df, **options)


@pytest.fixture(scope="module")
def tables(spark):
    return make_helpdesk_export(spark)


@pytest.fixture(scope="module")
def source(tables):
    return FrameSource(tables)


def test_second_refresh_overwrites_schema_and_rows(tables, source, destination):
    old_source = FrameSource({**tables, "ticket": tables["ticket"].drop("badge")})
    Refresh(old_source, destination, HELPDESK_SETTINGS).run()
    assert "badge" not in destination.read("ticket_display").columns

    assert rows(refresh(source, destination, HELPDESK_SETTINGS)) == EXPECTED_REPORT
    assert set(destination.names()) == {JOURNAL, *(row[1] for row in EXPECTED_REPORT)}
    assert rows(destination.read("ticket")) == rows(tables["ticket"])
    assert rows(
        destination.read("ticket_display"), "owner", "badge", "vault.value"
    ) == expect(("Ash", "Bo", "v1"), ("Bo", "Bo", "v1"), (None, None, None))


@pytest.mark.parametrize(
    ("stage", "table"),
    list(
        zip(STAGES, ["sys_dictionary", MANIFEST, "person", MAPPING, "person_display"])
    ),
)
def test_refresh_resumes_from_failed_stage(source, destination, stage, table):
    completed_stages = STAGES[: STAGES.index(stage)]
    failing_store = SpyStore(destination, dies_in=table)
    with pytest.raises(OSError, match="made-up"):
        Refresh(source, failing_store, HELPDESK_SETTINGS).run()
    assert failing_store.written <= {
        row[1] for row in EXPECTED_REPORT if row[0] in (*completed_stages, stage)
    }

    spy_store = SpyStore(destination)
    job = Refresh(
        None if "ingest" in completed_stages else source, spy_store, HELPDESK_SETTINGS
    )
    job.resume()
    assert spy_store.written == {
        row[1] for row in EXPECTED_REPORT if row[0] not in completed_stages
    }
    assert rows(job.report()) == expect(
        *((*row, 1 if row[0] in completed_stages else 2) for row in EXPECTED_REPORT)
    )


def test_resume_reruns_stages_invalidated_by_upstream_rerun_or_settings_change(
    source, destination
):
    def resume_and_get_writes(settings: Settings) -> set[str]:
        spy_store = SpyStore(destination)
        Refresh(None, spy_store, settings).resume()
        return spy_store.written

    Refresh(source, destination, HELPDESK_SETTINGS).run()
    assert resume_and_get_writes(HELPDESK_SETTINGS) == set()

    Refresh(None, destination, HELPDESK_SETTINGS).run("mapping", "mapping")
    assert resume_and_get_writes(HELPDESK_SETTINGS) == {
        "ticket_display",
        "person_display",
    }

    current_rows_settings = replace(HELPDESK_SETTINGS, current_rows_only=True)
    assert resume_and_get_writes(current_rows_settings) == {
        MAPPING,
        "ticket_display",
        "person_display",
    }
    assert destination.read("ticket_display").count() == 2

    with pytest.raises(ValueError, match="need a source"):
        resume_and_get_writes(replace(HELPDESK_SETTINGS, base_tables=("ticket",)))


def test_extend_writes_only_tables_affected_by_new_base_table(source, destination):
    Refresh(source, destination, HELPDESK_SETTINGS).run()
    spy_store = SpyStore(destination)
    extended_settings = replace(
        HELPDESK_SETTINGS, base_tables=("ticket", "person", "visit")
    )
    job = Refresh(source, spy_store, extended_settings)
    job.extend()
    # Adding visit also ingests team, which makes person.team resolvable.
    display_tables = {"visit_display", "person_display"}
    assert spy_store.written == {MANIFEST, MAPPING, "visit", "team", *display_tables}
    assert rows(destination.read("person_display"), "team") == expect(
        ("Night shift",), (None,)
    )
    assert rows(job.report(), "table_name") == expect(
        *zip(set(destination.names()) - {JOURNAL})
    )


def test_target_removed_from_source_leaves_no_stale_labels(
    spark, tables, source, destination, tmp_path
):
    reduced_source = FrameSource(
        {name: df for name, df in tables.items() if name != "badge"}
    )
    fresh_store = FolderStore(spark, str(tmp_path / "fresh"))
    Refresh(source, destination, HELPDESK_SETTINGS).run()
    Refresh(reduced_source, destination, HELPDESK_SETTINGS).run(last="ingest")
    Refresh(None, destination, HELPDESK_SETTINGS).run("mapping")
    Refresh(reduced_source, fresh_store, HELPDESK_SETTINGS).run()
    assert destination.names() == fresh_store.names()
    for name in (MAPPING, "ticket_display", "person_display"):
        assert rows(destination.read(name)) == rows(fresh_store.read(name))


def test_removing_base_table_retires_only_tables_written_by_refresh(
    tables, source, destination
):
    destination.write("visit", tables["visit"])
    Refresh(source, destination, HELPDESK_SETTINGS).run()
    Refresh(
        source, destination, replace(HELPDESK_SETTINGS, base_tables=("person",))
    ).extend()
    system_tables = {JOURNAL, MANIFEST, MAPPING, "sys_db_object", "sys_dictionary"}
    assert set(destination.names()) == {
        *system_tables,
        "person",
        "person_display",
        "visit",
    }


@pytest.fixture
def entries(spark, destination):
    """Return two completed journal entries covering duplicates, null labels, no labels and no rows."""
    df = frame(
        spark, "`a.b` string, rows int", ("x", 1), ("x", 1), ("", None), (None, None)
    )
    destination.write("plain", df)
    label_metadata = {LABEL_SOURCE: "person.name"}
    df = df.select(
        *(column(name).alias(name, metadata=label_metadata) for name in df.columns)
    )
    destination.write("full", df)
    destination.write("empty", df.limit(0))
    return [
        JournalEntry(1, 1, "ingest", True, ["empty", "full"], "{}", []),
        JournalEntry(2, 2, "display", True, ["empty", "full", "plain"], "{}", []),
    ]


def test_table_stats_count_all_rows_and_include_empty_tables(destination, entries):
    report_df = collect_table_stats(destination, entries)
    assert report_df.collect() == [
        ("ingest", "empty", 0, None, None, 1),
        ("ingest", "full", 4, None, None, 1),
        ("display", "empty", 0, 2, 0, 2),
        ("display", "full", 4, 2, 5, 2),
        ("display", "plain", 4, 0, 0, 2),
    ]
    empty_report_df = collect_table_stats(destination, [])
    assert empty_report_df.dtypes == report_df.dtypes
    assert not rows(empty_report_df)


def test_table_stats_scan_in_one_stage_and_only_for_counts(spark, destination, entries):
    report_df = collect_table_stats(destination, entries)
    assert (
        measure_rows_read(spark, report_df.select("stage", "table_name").collect) == []
    )
    assert measure_rows_read(spark, report_df.collect) == [12]


def test_labelling_stages_require_completed_ingestion(destination):
    with pytest.raises(RuntimeError, match="finished ingestion"):
        Refresh(None, destination, HELPDESK_SETTINGS).run("mapping")


def test_extend_requires_completed_refresh(source, destination):
    with pytest.raises(RuntimeError, match="resume"):
        Refresh(source, destination, HELPDESK_SETTINGS).extend()


def test_run_in_place_labels_externally_ingested_tables(spark, tables, destination):
    map_parallel(spark, lambda name: destination.write(name, tables[name]), tables)
    spy_store = SpyStore(destination)
    job = Refresh(None, spy_store, HELPDESK_SETTINGS)
    job.run_in_place()
    assert spy_store.written == {MANIFEST, MAPPING, "ticket_display", "person_display"}
    assert rows(job.report().drop("written_in")) == EXPECTED_REPORT


def test_refresh_and_publish_support_catalog_destination(spark, source):
    spark.sql("CREATE DATABASE refreshed")
    assert (
        rows(refresh(source, CatalogStore(spark, "refreshed"), HELPDESK_SETTINGS))
        == EXPECTED_REPORT
    )
    assert rows(spark.table("refreshed.person_display"), "boss") == expect(
        (None,), ("Ash",)
    )

    published_df = publish(source, CatalogStore(spark, "refreshed"), HELPDESK_SETTINGS)
    comments = {
        f"{t}_display": f"Display values extracted for {t}"
        for t in ("ticket", "person")
    }
    assert rows(published_df) == expect(
        *(
            (
                stage,
                name,
                "spark_catalog",
                "refreshed",
                row_count,
                comments.get(name),
                stage == "ingest",
            )
            for stage, name, row_count, _, _ in EXPECTED_REPORT
        )
    )


def test_destination_must_match_settings_and_manifest(
    spark, tables, source, destination
):
    spark.sql("CREATE DATABASE misnamed")
    catalog_store = CatalogStore(spark, "misnamed")
    with pytest.raises(ValueError, match="the settings name the destination"):
        Stages(
            catalog_store,
            replace(HELPDESK_SETTINGS, destination_schema="other"),
            source,
        )
    manifest_df = Stages(
        destination, HELPDESK_SETTINGS, landed=tables
    ).store_manifest()[MANIFEST]
    catalog_store.write(MANIFEST, manifest_df)
    with pytest.raises(ValueError, match="the manifest sends tables to"):
        Stages(catalog_store, HELPDESK_SETTINGS, source).copy_listed_tables()


def test_display_tables_use_corrected_mapping(tables, destination):
    stages = Stages(destination, HELPDESK_SETTINGS, landed=tables)
    stages.store_manifest()
    mapping_df = stages.store_mapping()[MAPPING]
    corrected_df = destination.write("corrected", mapping_df.replace("name", "sys_id"))
    destination.write(MAPPING, corrected_df)

    display_tables = Stages(
        destination, HELPDESK_SETTINGS, landed=tables
    ).store_display_tables()
    assert rows(display_tables["person_display"], "boss") == expect((None,), ("p1",))


def test_ingestion_reports_manifest_tables_missing_from_source(
    tables, source, destination
):
    stages = Stages(destination, HELPDESK_SETTINGS, source, landed=tables)
    report_df = build_ingestion_report(
        stages.store_manifest()[MANIFEST], stages.copy_listed_tables()
    )
    assert rows(report_df.where("table_name IN ('ticket', 'site')")) == expect(
        ("ticket", "copied", 3, 2, 6, None), ("site", "absent", None, None, None, None)
    )


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        (Stages.copy_metadata, "sys_db_object"),
        (Stages.copy_listed_tables, MANIFEST),
        (Stages.store_mapping, MANIFEST),
        (Stages.store_display_tables, MAPPING),
    ],
)
def test_stage_with_missing_input_fails_without_writing(
    tables, destination, stage, missing
):
    source = FrameSource({"sys_dictionary": tables["sys_dictionary"]})
    with pytest.raises(MissingTableError, match=missing):
        stage(Stages(destination, HELPDESK_SETTINGS, source))
    assert destination.names() == []


def test_rejects_same_source_and_destination(spark, tmp_path):
    source = FolderStore(spark, str(tmp_path))
    destination = FolderStore(spark, f"file:{tmp_path}/")
    with pytest.raises(ValueError, match="both source and destination"):
        Refresh(source, destination, HELPDESK_SETTINGS).run()
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"base_tables": ()}, "empty"),
        ({"base_tables": ("a", "b", "a")}, "repeated"),
        ({"base_tables": ("a",), "excluded_tables": ("a",)}, "excluded"),
        ({"base_tables": "task"}, "list of names"),
        ({"base_tables": (" ",)}, "list of names"),
        ({"base_tables": ("a",), "inherit_depth": 11}, "inherit_depth"),
        ({"base_tables": ("a",), "destination_schema": ""}, "destination_schema"),
    ],
)
def test_rejects_invalid_settings(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**arguments)


def test_example_settings_match_defaults():
    settings = Settings.from_toml(
        Path(__file__).parent.parent / "settings.example.toml"
    )
    assert settings == Settings(settings.base_tables, settings.excluded_tables)
