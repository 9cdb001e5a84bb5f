"""Status values reported by readers."""

START = "start"
READ_IN = "read-in"
UPDATE_STREAM_DESCRIPTION = "update-stream-description"
EXHAUSTED = "exhausted"
SHUTTING_DOWN = "shutting-down"
BEFORE_START = "before-start"

# Error text for a reader that found no new records. The reader is idle, not failed.
TIMEOUT = "timeout"
# Error text for a pass that ended while a shard was still open or failing.
UNFINISHED = "unfinished"
