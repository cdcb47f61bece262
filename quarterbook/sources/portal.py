"""Fetch published files. Executors download in parallel, directly to shared storage."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.schema import RESPONSE_SCHEMA, columns
from quarterbook.session import materialize, get_shuffle_partitions
from quarterbook.storage import CHUNK_BYTES, TaskFolder

DOWNLOAD_SCHEMA = columns(
    resource_id="string",
    copy_name="string",
    size_bytes="long",
    sha256="string",
    error="string",
    failure="string",
)

_TRANSFER_ERRORS = (OSError, HTTPException, ValueError)


class Portal(Protocol):
    """Interface for downloading resources by URL."""

    def download(self, resources: DataFrame, folder: str) -> DataFrame:
        """Download each `url` to a uniquely named file in `folder` when the result is evaluated.

        Each result row has either `copy_name`, `size_bytes` and `sha256`, or an `error`.
        A URL unknown to the portal may produce no row.
        """


@dataclass(frozen=True)
class WebClient:
    """HTTP client for tasks. URLs come from the publisher's catalog, so only `schemes` are allowed.

    `opener` works like `urlopen`; override it to add credentials or a proxy.
    """

    timeout_seconds: float = 60
    schemes: tuple[str, ...] = ("http", "https")
    opener: Callable = urlopen

    def chunks(self, url: str) -> Iterator[bytes]:
        """Stream the response body in chunks. Raises if its size differs from `Content-Length`."""
        if urlsplit(url).scheme not in self.schemes:
            raise ValueError(f"only {', '.join(self.schemes)} addresses are fetched")
        received_bytes = 0
        encoded_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
        with self.opener(encoded_url, timeout=self.timeout_seconds) as response:
            while chunk := response.read(CHUNK_BYTES):
                received_bytes += len(chunk)
                yield chunk
            expected_bytes = int(response.headers.get("Content-Length", received_bytes))
        if received_bytes != expected_bytes:
            raise OSError(
                f"the transfer ended after {received_bytes} of {expected_bytes} bytes"
            )


@dataclass(frozen=True)
class WebPortal:
    """Portal backed by the publisher's live site."""

    client: WebClient = WebClient()

    def catalog(self, spark: SparkSession, urls: Sequence[str]) -> DataFrame:
        """Fetch each dataset's listing once. Datasets are numbered from 1 in the order given."""
        datasets = spark.createDataFrame(
            list(enumerate(urls, 1)), "dataset_id bigint, url string"
        )
        return materialize(
            run_file_tasks(datasets, partial(_ask, self.client), RESPONSE_SCHEMA)
        )

    def download(self, resources: DataFrame, folder: str) -> DataFrame:
        downloads = _repartition_downloads(resources.select("resource_id", "url"))
        return run_file_tasks(
            downloads, partial(_download_resource, self.client), DOWNLOAD_SCHEMA, folder
        )


@dataclass(frozen=True)
class SavedPortal:
    """Portal that replays saved responses (`url`, `http_status`, `body`) for offline runs."""

    answers: DataFrame

    def download(self, resources: DataFrame, folder: str) -> DataFrame:
        matched_responses = self.answers.join(
            resources.select("resource_id", "url"), "url"
        )
        return run_file_tasks(
            matched_responses, _copy_saved_resource, DOWNLOAD_SCHEMA, folder
        )


def _ask(client: WebClient, row: dict) -> Iterable[dict]:
    response = {**row, "fetched_at": datetime.now(UTC).replace(tzinfo=None)}
    try:
        body = b"".join(client.chunks(row["url"])).decode("utf-8-sig", errors="replace")
        response.update(http_status=200, body=body)
    except _TRANSFER_ERRORS as error:
        response.update(
            http_status=error.code if isinstance(error, HTTPError) else None
        )
    return [response]


def _download_resource(
    client: WebClient, row: dict, folder: TaskFolder
) -> Iterable[dict]:
    try:
        return [_save_resource(row["resource_id"], client.chunks(row["url"]), folder)]
    except _TRANSFER_ERRORS as error:
        failure = "http_error" if isinstance(error, HTTPError) else "no_answer"
        return [
            {"resource_id": row["resource_id"], "error": str(error), "failure": failure}
        ]


def _copy_saved_resource(row: dict, folder: TaskFolder) -> Iterable[dict]:
    status = row["http_status"]
    if status == 200 and row["body"] is not None:
        return [_save_resource(row["resource_id"], [row["body"]], folder)]
    error = "no answer" if status in (None, 200) else f"HTTP Error {status}"
    failure = {None: "no_answer", 200: "no_body"}.get(status, "http_error")
    return [{"resource_id": row["resource_id"], "error": error, "failure": failure}]


def _save_resource(
    resource_id: str, chunks: Iterable[bytes], folder: TaskFolder
) -> dict:
    # Use a unique name per attempt so a retried or speculative task cannot corrupt a good copy.
    file_name = uuid.uuid4().hex
    return {
        "resource_id": resource_id,
        "copy_name": file_name,
        **folder.write_chunks(file_name, chunks),
    }


def _repartition_downloads(downloads: DataFrame) -> DataFrame:
    """Set the partition count independently of data size, since each small row is a long download."""
    return downloads.repartition(
        get_shuffle_partitions(downloads.sparkSession), "resource_id"
    )
