"""Ingest tables from the ticketing system's paginated JSON API.

The ID space is split into ranges (slices), and each task paginates through one of them. This
parallelizes the load, avoids large offsets, and limits a task retry to its own slice.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legible.sources.json_lines import parse_lines
from legible.sources.scratch import materialize_with_counts
from legible.sources.stores import TableSource

OPEN_END = ""
"""Sentinel for the unbounded end of a slice, so that the slices cover every possible ID."""


class IncompleteLoadError(RuntimeError):
    """Raised when a load is incomplete or some records do not match the table's schema."""


class ApiClient(Protocol):
    """Interface to a source system's API. Clients are sent to executors and must be picklable."""

    def count(self, table: str) -> int:
        """Return the table's record count as reported by the source system."""

    def pages(self, table: str, low: str, high: str) -> Iterator[list[dict]]:
        """Yield pages of records with ``low <= id < high``. An empty bound means unbounded."""


@dataclass(frozen=True)
class PagedClient:
    """A client for APIs that respond with ``{"result": [...]}`` and a link to the next page.

    The next page URL comes from the ``Link`` header or the ``next`` field, and the record count
    from the ``X-Total-Count`` header or the ``total`` field.

    Attributes:
        url: URL template for a slice's first page, with ``{table}``, ``{low}`` and ``{high}``
            placeholders. The API must treat an empty bound as unbounded.
        headers: Sent with every request, for example to authenticate; never to another host.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def count(self, table: str) -> int:
        return int(self._get(self._first_page(table, OPEN_END, OPEN_END))["total"])

    def pages(self, table: str, low: str, high: str) -> Iterator[list[dict]]:
        url = self._first_page(table, low, high)
        while url:
            page = self._get(url)
            yield page["result"]
            url = page.get("next") and urljoin(url, page["next"])

    def _first_page(self, table: str, low: str, high: str) -> str:
        return self.url.format(
            table=quote(table, safe=""), low=quote(low), high=quote(high)
        )

    def _get(self, url: str) -> dict:
        if urlsplit(url)[:2] != urlsplit(self.url)[:2]:
            raise ValueError(f"the next page lies on another host: {url}")
        request = Request(url, headers={"Accept": "application/json"})
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        with urlopen(request, timeout=self.timeout_seconds) as response:
            page = json.load(response)
            if link := re.search(
                r'<([^>]*)>\s*;\s*rel="next"', response.headers.get("Link", "")
            ):
                page["next"] = link[1]
            page.setdefault("total", response.headers.get("X-Total-Count"))
        return page


def get_slice_bounds(slices: int) -> list[str]:
    """Return the slice boundaries. IDs are random hex, so equal-width ranges are balanced."""
    split_points = (f"{i * 0x10000 // slices:04x}" for i in range(1, slices))
    return [OPEN_END, *split_points, OPEN_END]


class ApiSource(TableSource):
    """A refresh source that reads tables from a live system's API.

    Args:
        schemas: Maps each available table to the schema used to parse its records.
        slices: Number of tasks per table, which also caps concurrent requests per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        client: ApiClient,
        schemas: Mapping[str, StructType],
        slices: int = 8,
    ) -> None:
        self.location = "the source system's API"
        self._spark = spark
        self._client = client
        self._schemas = schemas
        self._bounds = get_slice_bounds(slices)

    def names(self) -> list[str]:
        return list(self._schemas)

    def read(self, name: str) -> DataFrame:
        """Eagerly fetch a table into shared storage, and raise if the load is incomplete.

        The table may change during the load, so any record count between the source system's
        counts before and after the load is accepted.
        """
        count_before = self._client.count(name)
        parsed_df = parse_lines(self._records(name), self._schemas[name]).select("row")
        loaded_df, counts = materialize_with_counts(
            parsed_df, records="count(*)", readable="count(row)"
        )
        min_count, max_count = sorted([count_before, self._client.count(name)])
        if (
            counts["readable"] < counts["records"]
            or not min_count <= counts["records"] <= max_count
        ):
            raise IncompleteLoadError(
                f"{name} has {count_before} records, but the load got {counts}"
            )
        return loaded_df.select("row.*")

    def _records(self, table: str) -> DataFrame:
        client, bounds = self._client, self._bounds

        def fetch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slice_index in batch["id"].to_pylist():
                    for page in client.pages(
                        table, bounds[slice_index], bounds[slice_index + 1]
                    ):
                        lines = pa.array(map(json.dumps, page), pa.string())
                        yield pa.record_batch([lines], ["line"])

        slices = len(bounds) - 1
        return self._spark.range(slices, numPartitions=slices).mapInArrow(
            fetch_slices, "line string"
        )
