"""Service limits and timeouts."""

from datetime import UTC, datetime, timedelta

# Jobs never read the wall clock, so reruns are deterministic. They use this as the current
# time when the caller does not provide one.
DEFAULT_NOW = datetime(2025, 4, 15, 12, 0, tzinfo=UTC)
SERVICE_START = datetime(2025, 1, 1, tzinfo=UTC)

MAX_KEYS_PER_CALL = 50
KEYS_PER_BULK_REQUEST = 1000
WORKERS_PER_SOURCE = 3
PAGES_PER_PASS = 1_000_000

MAX_ATTEMPTS = 5
MAX_ERROR_CHARS = 4000

LEASE = timedelta(seconds=300)
RENEWAL_INTERVAL = LEASE / 3
SWEEP_INTERVAL = timedelta(minutes=2)
HEARTBEAT_TIMEOUT = timedelta(seconds=60)
HEARTBEAT_INTERVAL = HEARTBEAT_TIMEOUT / 3
LOAD_GRACE = timedelta(minutes=15)
RAW_RETENTION = timedelta(days=90)
