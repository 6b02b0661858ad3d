"""The control register: a declarative list of controls with defaults applied.

The register is configuration, not data: it does not grow with the batches.
It is read once on the Spark driver (its size is checked) so that the suite
can build one plan per declared control, and it is turned back into a small
DataFrame for joins with results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTROL_TYPES = ("precheck", "sql", "gate")
# Upper bound on register entries read to the driver; a register is a config list.
MAX_REGISTER_ENTRIES = 10_000

REGISTER_SCHEMA = (
    "control_id string, position int, type string, enabled boolean, blocking boolean, "
    "severity string, description string, sql_path string, threshold double, query string"
)


class RegisterError(ValueError):
    """The register holds an entry that cannot be used."""


@dataclass(frozen=True)
class ControlEntry:
    control_id: str
    position: int
    type: str
    enabled: bool
    blocking: bool
    severity: str
    description: str
    sql_path: str | None
    threshold: float
    query: str | None
    params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def is_gate(self) -> bool:
        return self.type == "gate"


def _clean(v):
    if v is None:
        return None
    v = str(v).strip()
    return v or None


def entries_from_rows(rows: list[dict]) -> list[ControlEntry]:
    """Apply the register defaults to raw entries given in register order.

    The id is ``control_id``, else ``id``, trimmed; entries without one are
    dropped. type defaults to sql (trimmed, lower case) and must be precheck,
    sql or gate; severity defaults to BLOCK (trimmed, upper case); enabled to
    true; blocking to (severity = BLOCK); description to the id; threshold to 0.
    """
    out: list[ControlEntry] = []
    for row in rows:
        cid = _clean(row.get("control_id")) or _clean(row.get("id"))
        if cid is None:
            continue
        ctype = (_clean(row.get("type")) or "sql").lower()
        if ctype not in CONTROL_TYPES:
            raise RegisterError(f"control {cid}: unknown type {row.get('type')!r}")
        severity = (_clean(row.get("severity")) or "BLOCK").upper()
        enabled = row.get("enabled")
        blocking = row.get("blocking")
        threshold = row.get("threshold")
        params = {}
        for p in row.get("params") or []:
            name = p["name"] if isinstance(p, dict) else p.name
            value = p["value"] if isinstance(p, dict) else p.value
            if name is not None:
                params[name] = value
        out.append(
            ControlEntry(
                control_id=cid,
                position=len(out) + 1,
                type=ctype,
                enabled=True if enabled is None else bool(enabled),
                blocking=(severity == "BLOCK") if blocking is None else bool(blocking),
                severity=severity,
                description=row.get("description") if row.get("description") is not None else cid,
                sql_path=row.get("sql_path"),
                threshold=0.0 if threshold is None else float(threshold),
                query=row.get("query"),
                params=params,
            )
        )
    return out


def load_register(register: DataFrame) -> list[ControlEntry]:
    """Read the register to the driver in its stored order, with defaults applied."""
    ordered = register.withColumn("_order", F.monotonically_increasing_id())
    rows = ordered.orderBy("_order").limit(MAX_REGISTER_ENTRIES + 1).collect()
    if len(rows) > MAX_REGISTER_ENTRIES:
        raise RegisterError(f"register has more than {MAX_REGISTER_ENTRIES} entries")
    return entries_from_rows([r.asDict(recursive=True) for r in rows])


def register_table(spark: SparkSession, entries: list[ControlEntry]) -> DataFrame:
    """The register as rows: one per entry with an id, position in register order."""
    data = [
        (e.control_id, e.position, e.type, e.enabled, e.blocking, e.severity, e.description,
         e.sql_path, e.threshold, e.query)
        for e in entries
    ]
    return spark.createDataFrame(data, REGISTER_SCHEMA)


def register_lookup(spark: SparkSession, entries: list[ControlEntry]) -> DataFrame:
    """One row per control id (its first entry), for joins with stored results.

    Built from the size-checked register, so it is safe to broadcast.
    """
    seen, first = set(), []
    for e in entries:
        if e.control_id not in seen:
            seen.add(e.control_id)
            first.append(e)
    return F.broadcast(register_table(spark, first))


def first_entry(entries: list[ControlEntry], control_id: str) -> ControlEntry | None:
    for e in entries:
        if e.control_id == control_id:
            return e
    return None


def threshold_of(entries: list[ControlEntry], control_id: str, default: float = 0.0) -> float:
    e = first_entry(entries, control_id)
    return default if e is None else e.threshold


def param_of(entries: list[ControlEntry], control_id: str, name: str, default=None):
    e = first_entry(entries, control_id)
    if e is None or name not in e.params or e.params[name] is None:
        return default
    return e.params[name]


def suite_order(entries: list[ControlEntry]) -> list[tuple[int, ControlEntry]]:
    """(position, entry) in evaluation order: register order, gate entries after all others."""
    ordered = [e for e in entries if not e.is_gate] + [e for e in entries if e.is_gate]
    return [(i + 1, e) for i, e in enumerate(ordered)]
