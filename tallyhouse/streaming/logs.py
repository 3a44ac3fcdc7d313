"""Per-batch tables of a stream and their compaction.

Streams here never rewrite earlier output: every micro-batch writes one new
table named ``<prefix>/batch-<id>`` (written once, so a replayed batch finds it
and skips), and a compaction writes ``<prefix>/upto-<id>`` folding everything up
to that batch.  Readers take the newest folded table and the batch tables
after it.
"""

from __future__ import annotations

from tallyhouse.sinks.store import TableStore


def batch_number(name: str) -> int:
    return int(name.rsplit("-", 1)[-1])


def batch_table(prefix: str, batch_id: int) -> str:
    return f"{prefix}/batch-{batch_id:09d}"


def folded_table(prefix: str, batch_id: int) -> str:
    return f"{prefix}/upto-{batch_id:09d}"


def live_tables(store: TableStore, prefix: str) -> list[str]:
    """The newest folded table below ``prefix`` (if any) and every batch table committed after it."""
    names = store.tables_under(prefix)
    folded = [n for n in names if n.split("/")[-1].startswith("upto-")]
    upto = max((batch_number(n) for n in folded), default=-1)
    later = [n for n in names if n.split("/")[-1].startswith("batch-") and batch_number(n) > upto]
    return ([folded_table(prefix, upto)] if upto >= 0 else []) + later


def live_paths(store: TableStore, prefix: str) -> list[str]:
    return [s.path for n in live_tables(store, prefix) for s in store.live_segments(n)]
