"""Default reader options: records per page and the polling interval."""

DEFAULT_PAGE_SIZE = 100
DEFAULT_TIMEOUT_MS = 5000
