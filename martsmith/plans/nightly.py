"""The whole nightly run, from landed files to the rule report.

Each night writes its tables into a folder of its own. A record of the run, written last, puts all of
them in force together. A night that fails a rule or stops half-way therefore changes nothing that
readers see, and the next night continues from the last one that passed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.checks import ContractFailure, contract_report
from martsmith.plans import sales
from martsmith.plans.build import run_build
from martsmith.plans.loads import load_feeds, load_status_seed
from martsmith.sources.store import TableStore
from martsmith.sources.tables import ORDER_STATUS_CODES, RAW_CUSTOMERS, RAW_ORDERS

RUNS = "nightly_runs"
REPORT = "rule_report"


class NightTables(TableStore):
    """Tables of one night; what it has not written yet is read from the night in force before it."""

    def __init__(self, store: TableStore, before: TableStore | None):
        super().__init__(store.spark, f"{store.root}/night-{uuid.uuid4().hex[:12]}")
        self.before = before

    def read(self, name: str) -> DataFrame | None:
        own = super().read(name)
        return self.before.read(name) if own is None and self.before is not None else own


def tables_in_force(store: TableStore) -> TableStore | None:
    """Tables of the newest night that passed all its rules, or None before the first."""
    runs = store.read(RUNS)
    passed = None if runs is None else runs.where("failed_gate IS NULL").orderBy(F.desc("run_no")).first()
    return None if passed is None else TableStore(store.spark, passed["folder"])


def finish_night(store: TableStore, night: TableStore, run_ts: str, failed_gate: str | None) -> None:
    """Record the night in the table of runs; without a failed gate this puts its tables in force."""
    run = store.spark.createDataFrame([(store.latest_version(RUNS) + 1, str(run_ts), night.root, failed_gate)],
                                      "run_no int, run_ts string, folder string, failed_gate string")
    runs = store.read(RUNS)
    store.write((run if runs is None else runs.unionByName(run)).coalesce(1), RUNS)


def _check(store: TableStore, night: TableStore, run_ts: str, gate: str, report: DataFrame) -> None:
    """Stop the night if the report holds a failed rule."""
    failed = report.where("status = 'fail'").count()
    if failed:
        finish_night(store, night, run_ts, gate)
        raise ContractFailure(f"{failed} {gate} rules failed; see {REPORT} in {night.root}")


def run_night(store: TableStore, landing: str, run_ts: str) -> TableStore:
    """Run one night over the files in ``landing`` and return its tables, which are then in force.

    ``landing`` has a folder for each raw feed and one for the status lookup. The steps are: load the
    feeds, check the source rules, snapshot customers, load the lookup, build dimension and fact, and
    check all other rules. The first gate with a failing rule raises ContractFailure: no later step runs,
    and the tables in force stay. The night's folder keeps its report, one row per rule checked.
    """
    night = NightTables(store, tables_in_force(store))
    feeds = load_feeds(night, landing)
    orders, customers = feeds[RAW_ORDERS], feeds[RAW_CUSTOMERS]
    sources = night.write(contract_report(feeds, sales.SOURCE_CONTRACTS), REPORT)
    _check(store, night, run_ts, "source", sources)

    run_build(night, orders, customers, run_ts, steps=("stage", "snapshot"))
    load_status_seed(night, f"{landing}/{ORDER_STATUS_CODES}")
    fact = run_build(night, orders, customers, run_ts, steps=("dimension", "fact", "audit"))

    models = {"stg_orders": sales.stage_orders(orders), "stg_customers": sales.stage_customers(customers),
              "dim_customers": night.read("dim_customers"), "fact_orders": fact}
    rules = {**sales.STAGING_CONTRACTS, **sales.DIM_CONTRACTS, **sales.FACT_CONTRACTS}
    report = night.write(sources.unionByName(contract_report(models, rules)).coalesce(1), REPORT)
    _check(store, night, run_ts, "model", report)
    finish_night(store, night, run_ts, None)
    return night
