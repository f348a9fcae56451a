"""eventide: event-time analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for timestamped events:
windowed aggregation, sliding top-N rankings, page-view and unique-visitor
counts, time-bounded joins, two-stream reconciliation, event-sequence and
timeout detection, late-data handling, keyed state, changelogs, user
functions and connectors.  Every operator has a batch form; operators whose
result depends on arrival order or state also have a Structured Streaming
form in :mod:`eventide.streaming`.

Subpackages:

* :mod:`eventide.sources`   -- table loading, text-line parsers, topics and sinks
* :mod:`eventide.functions` -- column expressions (token split, JVM string hash, ...)
* :mod:`eventide.operators` -- windows, rankings, joins, patterns, lateness, keyed scans
* :mod:`eventide.plans`     -- named end-to-end jobs over the event tables
* :mod:`eventide.streaming` -- streaming forms and the run-to-completion helper
"""

from eventide.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
