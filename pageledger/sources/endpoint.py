"""Executor-side HTTP client for live sources, with rate limiting, retries and a kill switch.

This module is pickled by value and sent to executors with the tasks that use it, so it imports
nothing from the rest of the package.
"""

import sys
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_CODES = (408, 429)


@dataclass(frozen=True)
class Endpoint:
    """HTTP endpoint for page payloads. ``{source}`` in the URL is replaced with the source name.

    A request is attempted up to ``tries`` times in total, with a backoff that starts at
    ``backoff_s`` and doubles on each retry. Override ``post`` to use another transport or to
    refresh expiring credentials.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 30.0
    tries: int = 3
    backoff_s: float = 4.0

    def post(self, source: str, payload: str) -> tuple[bytes, str]:
        """Send one POST request and return the raw response body and its content type."""
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(
            self.url.replace("{source}", source), payload.encode(), headers
        )
        with urlopen(request, timeout=self.timeout_s) as response:
            return response.read(), response.headers.get("Content-Type")


@dataclass
class RateLimitedClient:
    """Per-worker client that enforces a minimum interval between requests, including retries."""

    endpoint: Endpoint
    is_paused: Callable[[str], bool] = lambda source: False

    def __post_init__(self) -> None:
        # Throttle the first request too, in case a lost task has just sent one.
        self._last_call = time.monotonic()

    def fetch(self, source: str, payload: str, min_interval_s: float) -> dict:
        """Fetch one page, retrying transient failures.

        Returns ``outcome`` (answered, failed or paused), ``tries``, and the body or error.
        """
        error = None
        for attempt in range(self.endpoint.tries):
            backoff_s = self.endpoint.backoff_s * 2 ** (attempt - 1) if attempt else 0.0
            time.sleep(
                max(backoff_s, self._last_call + min_interval_s - time.monotonic(), 0.0)
            )
            if self.is_paused(source):
                return {"outcome": "paused", "tries": attempt, "error": error}
            self._last_call = time.monotonic()
            try:
                body, content_type = self.endpoint.post(source, payload)
            except (OSError, HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}"
                if _is_permanent_failure(exc):
                    break
            else:
                response = {"body": body, "content_type": content_type}
                return {"outcome": "answered", "tries": attempt + 1, **response}
        return {"outcome": "failed", "tries": attempt + 1, "error": error}


def _is_permanent_failure(exc: Exception) -> bool:
    is_client_error = isinstance(exc, HTTPError) and exc.code < 500
    return is_client_error and exc.code not in _TRANSIENT_CODES


@dataclass(frozen=True)
class StoredKillSwitch:
    """Lets a running task check whether a source is paused in the latest source registry commit."""

    table_path: str

    def __call__(self, source: str) -> bool:
        fs, root = pyarrow.fs.FileSystem.from_uri(self.table_path)
        listing = fs.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True))
        commits = [
            entry.path for entry in listing if entry.base_name.startswith("commit=")
        ]
        if not commits:
            return False
        latest_commit = max(commits)
        registry = pyarrow.parquet.read_table(
            latest_commit, columns=["source", "paused"], filesystem=fs
        )
        return {"source": source, "paused": True} in registry.to_pylist()
