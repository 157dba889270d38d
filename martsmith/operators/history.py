"""Type 2 slowly changing dimension history (timestamp strategy).

A history table holds every version of every key: the source columns of the
row that opened it plus four bookkeeping columns

* ``scd_id``          unique id of the version (surrogate key of key and valid_from)
* ``scd_updated_at``  the source's update time when the version opened
* ``valid_from``      start of validity (inclusive)
* ``valid_to``        end of validity (exclusive); NULL while the version is open

Intervals are half-open and never overlap for one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.columns import surrogate_key, ts_literal
from martsmith.operators.joins import SALT, salt_dimension, salt_fact
from martsmith.operators.latest import latest_per_key

SCD_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")

_O = "__open_"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _version_id(keys: list[str], valid_from: Column) -> Column:
    return surrogate_key(*[F.col(k) for k in keys], valid_from)


def _data_columns(history: DataFrame | None, source: DataFrame) -> list[str]:
    cols = [c for c in source.columns if c not in SCD_COLUMNS]
    if history is not None:
        cols += [c for c in history.columns if c not in SCD_COLUMNS and c not in cols]
    return cols


def first_snapshot(source: DataFrame, keys: str | Sequence[str], updated_at: str = "updated_at") -> DataFrame:
    """History after the very first run: one open version per key, valid from its update time."""
    keys = _keys(keys)
    src = source.where(F.col(updated_at).isNotNull())
    return src.select(
        "*",
        _version_id(keys, F.col(updated_at)).alias("scd_id"),
        F.col(updated_at).alias("scd_updated_at"),
        F.col(updated_at).alias("valid_from"),
        F.lit(None).cast(src.schema[updated_at].dataType).alias("valid_to"),
    )


def scd2_snapshot(
    history: DataFrame | None,
    source: DataFrame,
    keys: str | Sequence[str],
    updated_at: str = "updated_at",
    run_ts=None,
    invalidate_hard_deletes: bool = False,
) -> DataFrame:
    """Apply one snapshot run of ``source`` (one row per key) to ``history``.

    * a new key opens a version at its ``updated_at``;
    * a later ``updated_at`` than the open version's closes it and opens a new
      one, both at that time, or at ``run_ts`` when the open version began later
      (a key that returned and then sent an older change); an equal or earlier
      ``updated_at`` changes nothing;
    * with ``invalidate_hard_deletes`` a key missing from the source has its
      open version closed at ``run_ts``;
    * a key that returns after being closed opens at its ``updated_at``, or at
      ``run_ts`` when that is not later than its latest boundary, so the gap
      stays uncovered and intervals never overlap.

    Plan: one full outer join of the open versions with the source on the key,
    a classification with ``when`` and ``inline`` to emit one or two rows per
    key, and a union with the closed versions, which pass through untouched.
    """
    keys = _keys(keys)
    src = source.where(F.col(updated_at).isNotNull())
    if history is None:
        return first_snapshot(src, keys, updated_at)

    data_cols = _data_columns(history, src)
    types = {f.name: f.dataType for f in history.schema.fields}
    types.update({f.name: f.dataType for f in src.schema.fields})
    ts_type = types[updated_at]
    run_lit = ts_literal(run_ts, ts_type)

    open_ = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    boundary = closed.groupBy(*keys).agg(F.max("valid_to").alias("__boundary"))

    o = open_.select(*[F.col(c).alias(_O + c) for c in open_.columns])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(_O + k)
        cond = c if cond is None else cond & c
    j = src.join(o, cond, "full_outer").join(boundary, keys, "left")

    has_src = F.col(keys[0]).isNotNull()
    has_open = F.col(_O + keys[0]).isNotNull()
    upd = F.col(updated_at)
    newer = upd > F.col(_O + "scd_updated_at")
    change_at = F.when((upd > F.col(_O + "valid_from")) | run_lit.isNull(), upd).otherwise(run_lit)
    bnd = F.col("__boundary")
    new_from = F.when(bnd.isNull() | (upd > bnd) | run_lit.isNull(), upd).otherwise(run_lit)

    def src_val(c: str) -> Column:
        if c in src.columns:
            return F.col(c)
        return F.lit(None).cast(types[c])

    def open_val(c: str) -> Column:
        if c in open_.columns:
            return F.col(_O + c)
        return F.lit(None).cast(types[c])

    def version(vals, scd_id, scd_upd, vfrom, vto) -> Column:
        fields = [v.alias(c) for c, v in zip(data_cols, vals)]
        return F.struct(
            *fields,
            scd_id.alias("scd_id"),
            scd_upd.cast(ts_type).alias("scd_updated_at"),
            vfrom.cast(ts_type).alias("valid_from"),
            vto.cast(ts_type).alias("valid_to"),
        )

    open_vals = [open_val(c) for c in data_cols]
    src_vals = [src_val(c) for c in data_cols]
    null_ts = F.lit(None).cast(ts_type)

    def opened(vfrom: Column) -> Column:
        key_parts = [F.col(k) for k in keys]
        return version(src_vals, surrogate_key(*key_parts, vfrom), upd, vfrom, null_ts)

    def kept(vto: Column) -> Column:
        return version(open_vals, F.col(_O + "scd_id"), F.col(_O + "scd_updated_at"),
                       F.col(_O + "valid_from"), vto)

    rows = (
        F.when(has_src & ~has_open, F.array(opened(new_from)))
        .when(has_src & has_open & newer, F.array(kept(change_at), opened(change_at)))
        .when(~has_src & has_open & F.lit(invalidate_hard_deletes), F.array(kept(run_lit)))
        .otherwise(F.array(kept(F.col(_O + "valid_to"))))
    )
    touched = j.select(F.inline(rows))
    return touched.unionByName(closed.select(*data_cols, *SCD_COLUMNS), allowMissingColumns=True)


def open_and_missing(history: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> tuple[int, int]:
    """How many keys have an open version, and how many of those the source lacks."""
    keys = _keys(keys)
    present = source.select(*keys).distinct().withColumn("__present", F.lit(1))
    row = (current_versions(history).select(*keys).join(present, keys, "left")
           .agg(F.count(F.lit(1)), F.count_if(F.col("__present").isNull())).first())
    return row[0], row[1]


def scd2_replay(
    history: DataFrame | None,
    rows: DataFrame,
    keys: str | Sequence[str],
    step: str,
    updated_at: str = "updated_at",
    tiebreak: str = "_ingest_timestamp",
) -> DataFrame:
    """Apply one snapshot run per distinct ``step`` value, ascending, in one pass.

    Run ``s`` sees, per key, the row with the greatest ``(updated_at, tiebreak)``
    among rows with ``step <= s`` (NULL ``updated_at`` left out); nothing is
    deleted. Because that source only moves forward, a version opens exactly
    at the steps where the key's greatest ``updated_at`` rises, and carries
    that step's best row. So instead of running the snapshot once per step,
    this pre-aggregates each key to one row per step (map-side, so a hot key
    shrinks to at most one row per step) and compares each step with the
    running maximum of the earlier ones in a window per key. The result equals
    the step-by-step replay, and ``history`` (open versions from earlier runs)
    seeds the running maximum, so steps can be applied in several batches.
    """
    keys = _keys(keys)
    r = rows.where(F.col(updated_at).isNotNull())
    best = latest_per_key(r, keys + [step], [updated_at, tiebreak])
    ts_type = r.schema[updated_at].dataType

    if history is not None:
        open_ = history.where(F.col("valid_to").isNull())
        seed = open_.select(*keys, F.col("scd_updated_at").alias("__seed"))
        # Merged, not broadcast: open versions and changed keys grow with the feed.
        best = best.join(seed.hint("merge"), keys, "left")
    else:
        best = best.withColumn("__seed", F.lit(None).cast(ts_type))

    by_step = Window.partitionBy(*keys).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.greatest(F.max(updated_at).over(by_step), F.col("__seed"))
    opens = best.withColumn("__prev", prev).where(
        F.col("__prev").isNull() | (F.col(updated_at) > F.col("__prev"))
    )
    data_cols = [c for c in rows.columns if c not in SCD_COLUMNS]
    by_from = Window.partitionBy(*keys).orderBy(updated_at)
    new_versions = opens.select(
        *data_cols,
        _version_id(keys, F.col(updated_at)).alias("scd_id"),
        F.col(updated_at).alias("scd_updated_at"),
        F.col(updated_at).alias("valid_from"),
        F.lead(updated_at).over(by_from).alias("valid_to"),
    )
    if history is None:
        return new_versions

    first_new = new_versions.groupBy(*keys).agg(F.min("valid_from").alias("__close_at"))
    open_ = history.where(F.col("valid_to").isNull()).join(first_new.hint("merge"), keys, "left")
    open_ = open_.withColumn("valid_to", F.col("__close_at").cast(ts_type)).drop("__close_at")
    closed = history.where(F.col("valid_to").isNotNull())
    return (closed.unionByName(open_, allowMissingColumns=True)
            .unionByName(new_versions, allowMissingColumns=True))


def current_versions(history: DataFrame) -> DataFrame:
    """The open versions: those whose end of validity is NULL."""
    return history.where(F.col("valid_to").isNull())


def history_as_of(history: DataFrame, as_of=None) -> DataFrame:
    """All versions with an ``is_current`` flag, or the versions in force at one instant."""
    out = history.withColumn("is_current", F.col("valid_to").isNull())
    if as_of is None:
        return out
    ts_type = history.schema["valid_from"].dataType
    t = ts_literal(as_of, ts_type)
    return out.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    attributes: Sequence[str],
    hot: dict | None = None,
) -> DataFrame:
    """Attach to each fact the attributes of the version in force at the fact's time.

    Left equi-join on the key with the range predicate
    ``valid_from <= ts < valid_to`` (open end when ``valid_to`` is NULL). A fact
    without such a version, or with a NULL key or time, gets NULL attributes.

    The join is sort-merge on the key. For a single key, ``hot`` maps values
    holding a large share of the facts to salt counts (see
    :mod:`martsmith.operators.joins`): their facts are spread over that many
    salts and their versions repeated once per salt, so no task receives a
    hot key's facts alone.
    """
    keys = _keys(keys)
    salted = hot is not None and len(keys) == 1
    if salted:
        facts = salt_fact(facts, keys[0], hot)
        history = salt_dimension(history, keys[0], hot)
    h = history.select(
        *[F.col(k).alias("__h_" + k) for k in keys],
        *([F.col(SALT).alias("__h_salt")] if salted else []),
        F.col("valid_from").alias("__h_from"),
        F.col("valid_to").alias("__h_to"),
        *[F.col(a).alias("__h_" + a) for a in attributes],
    )
    cond = None
    for k in keys:
        c = F.col(k) == F.col("__h_" + k)
        cond = c if cond is None else cond & c
    if salted:
        cond = cond & (F.col(SALT) == F.col("__h_salt"))
    t = F.col(ts)
    cond = cond & (F.col("__h_from") <= t) & (F.col("__h_to").isNull() | (t < F.col("__h_to")))
    j = facts.join(h, cond, "left")
    out_cols = [c for c in facts.columns if c != SALT]
    return j.select(*out_cols, *[F.col("__h_" + a).alias(a) for a in attributes])


def content_history(rows: DataFrame, key: str, loaded_at: str, tracked: Sequence[str]) -> DataFrame:
    """Type 2 history of a feed without update times: a version opens where a load brings other content.

    Loads of a key follow each other by ``loaded_at``; a run of loads with equal ``tracked`` columns
    (NULL equals NULL) is one version, and a key missing from a load stays as it was. Of differing
    rows in one load the greatest counts, compared column by column with NULL lowest. Every load
    leaves one row per key before the shuffle by key, however often its files repeat.
    """
    loads = rows.groupBy(key, F.col(loaded_at).alias("valid_from")).agg(F.max(F.struct(*tracked)).alias("__content"))
    by_load = Window.partitionBy(key).orderBy("valid_from")
    marked = loads.select("*", F.lag("__content").over(by_load).alias("__before"), (F.row_number().over(by_load) == 1).alias("__first"))
    opened = marked.where(F.col("__first") | ~F.col("__content").eqNullSafe(F.col("__before")))
    return opened.select(key, "__content.*", "valid_from", F.lead("valid_from").over(by_load).alias("valid_to"))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, ts: str, attributes: Sequence[str],
               hot: dict | None = None) -> DataFrame:
    """Attach to each fact the attributes of its key's version in force at the time ``ts``.

    Facts and versions of a key are sorted together by time, and the last version is carried forward,
    so no fact meets every version of its key. A fact before the first version, after the end of the
    last one, or without a key or time gets NULL attributes. Keys in ``hot`` are split as in
    :mod:`martsmith.operators.joins`, with their versions in every part.
    """
    hot = hot or {}
    fact = salt_fact(facts, key, hot)
    versions = salt_dimension(history.where(F.col(key).isNotNull()), key, hot)
    version = F.struct("valid_to", *(F.col(a).alias(f"a{k}") for k, a in enumerate(attributes)))
    timeline = fact.select(key, SALT, F.col(ts).alias("__at"), F.lit(1).alias("__kind"), F.struct(*facts.columns).alias("__fact")).unionByName(
        versions.select(key, SALT, F.col("valid_from").alias("__at"), F.lit(0).alias("__kind"), version.alias("__version")), allowMissingColumns=True)
    so_far = Window.partitionBy(key, SALT).orderBy("__at", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.select("__kind", "__at", "__fact", F.last("__version", ignorenulls=True).over(so_far).alias("__v")).where("__kind = 1")
    valid = F.col("__v.valid_to").isNull() | (F.col("__at") < F.col("__v.valid_to"))
    return found.select("__fact.*", *(F.when(valid, F.col(f"__v.a{k}")).alias(a) for k, a in enumerate(attributes)))


def change_log(history: DataFrame, keys: str | Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """One row per changed tracked column between consecutive versions of a key.

    The previous version is the one whose ``valid_to`` equals the new
    version's ``valid_from``. NULL differs from a value; text compares exactly.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("valid_from")
    prev = history.select(
        *keys,
        "valid_from",
        F.lag("valid_to").over(w).alias("__prev_to"),
        *[F.col(c).cast("string").alias("__new_" + c) for c in tracked],
        *[F.lag(F.col(c).cast("string")).over(w).alias("__old_" + c) for c in tracked],
    ).where(F.col("__prev_to") == F.col("valid_from"))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__old_" + c).alias("old_value"),
                 F.col("__new_" + c).alias("new_value"))
        for c in tracked
    ])
    out = prev.select(*keys, F.col("valid_from").alias("changed_at"), F.inline(pairs))
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
