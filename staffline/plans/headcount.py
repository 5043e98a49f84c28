"""Monthly headcount movement.

A headcount snapshot holds one row per post and month. The movement of a month
P is the snapshot of P compared with the snapshot of its predecessor Q in the
accounting calendar:

* every row of P gets ``gl_actual_headcount_delta`` = its headcount minus the
  headcount of the Q row with the same match key (or its whole headcount when
  there is none);
* every Q row with non-zero headcount that vanished in P comes back as a
  *reversal row* dated in P with headcount 0 and delta = minus its headcount;
* every person with a non-zero delta gets a cause (hire, termination, intern,
  maternity or outstaff move, headcount change, transfer) on all their rows,
  with a suffix telling whether the post is a replacement or a new position.

All periods are computed in one plan: the Q snapshot is shifted onto P through
the (small, broadcast) calendar and joined to P on (P, match key). That single
full outer join yields the delta rows, the reversal rows and, through one
aggregate per (P, person), everything the cause rules need.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline import config
from staffline.functions.columns import is_live, null_safe_key_id, null_safe_key_text, period_month_index
from staffline.session import stored_once
from staffline.sources.schemas import SNAPSHOT_COLUMNS
from staffline.sources.sinks import SLOT, stored_in_slots

CALENDAR_COLUMNS = ["mth_id", "mth_desc_us", "mth_start_dt", "mth_end_dt", "year_id"]
KEY_ID = "_key_id"
KEY_TEXT = "_key_text"
HEAD = "decimal(9,4)"
SUM_HEAD = "decimal(38,4)"

#: What the diff itself needs, what people's causes need besides, and the rows' position kinds.
DELTA_COLUMNS = ("period_name", "assignment_id", "concat_key", "party_id", "actual_headcount")
CAUSE_COLUMNS = (*DELTA_COLUMNS, "data_type", "is_intern", "is_maternity", "is_outstaff", "bp_list")
KIND_COLUMNS = (*CAUSE_COLUMNS, "position_id")


def with_match_key(df: DataFrame) -> DataFrame:
    """Adds the null-tolerant match key (assignment_id, concat_key)."""
    return df.withColumns({
        KEY_ID: null_safe_key_id(F.col("assignment_id")),
        KEY_TEXT: null_safe_key_text(F.col("concat_key")),
    })


# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------

def previous_period(ledger_periods: DataFrame) -> DataFrame:
    """Each accounting month's predecessor in the main calendar.

    Adjustment periods and other period sets never act as predecessors. The
    calendar holds one row per month, so the ordered window runs in one task by
    design; its size is bounded by the number of months, not by the data.
    """
    months = (
        ledger_periods
        .where((F.col("period_set_name") == config.MAIN_CALENDAR)
               & (F.col("adjustment_period_flag") == config.NOT_ADJUSTMENT))
        .groupBy("period_name")
        .agg(
            F.min("period_year").alias("period_year"),
            F.min("period_num").alias("period_num"),
            F.min("mth_id").alias("mth_id"),
            F.min("mth_desc_us").alias("mth_desc_us"),
            F.min("start_date").alias("mth_start_dt"),
            F.min("end_date").alias("mth_end_dt"),
            F.min("year_id").alias("year_id"),
        )
    )
    order = Window.orderBy("period_year", "period_num", "period_name")
    return months.select(
        "period_name",
        F.lag("period_name").over(order).alias("prev_period_name"),
        *CALENDAR_COLUMNS,
    )


# --------------------------------------------------------------------------
# Snapshot preparation (the pure part of loading)
# --------------------------------------------------------------------------

def _content(columns: list[str]) -> Column:
    """Digest that differs between rows that differ in any of the columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256))


def by_repeated_key(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose match key no other row of their month has, all other rows).

    Only a digest of each key is shuffled, never a whole row. Keys that share a digest
    count as repeated, so the second part may hold a few rows too many, never too few.
    """
    digest = F.xxhash64("period_name", null_safe_key_id(F.col("assignment_id")), null_safe_key_text(F.col("concat_key")))
    counts = source.groupBy(digest.alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = stored_once(counts.where("_rows > 1").select("_repeated"), "repeated_keys")
    return tuple(source.join(repeated, digest == F.col("_repeated"), how) for how in ("left_anti", "left_semi"))


def flag_snapshot_rows(source: DataFrame, periods: list[str] | None = None,
                       columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct source rows of the requested periods, with ``_variants`` = rows sharing the match key.

    With ``columns`` only those are kept. Whether rows are copies or conflict still
    depends on all columns; a digest stands for the others, so they aren't shuffled.

    Only rows with a repeated match key are compared. Their copies collapse map-side
    in the de-duplication, the variants of a key are counted with a combining
    aggregate, and the counts are joined back, so neither a heavily repeated row nor a
    key with very many variants has to fit in one task (adaptive execution splits a
    skewed join partition).
    """
    rows = source.select(*SNAPSHOT_COLUMNS).where(F.col("period_name").isNotNull())
    if periods is not None:
        rows = rows.where(F.col("period_name").isin(list(periods)))
    single, repeated = by_repeated_key(rows)
    if columns is not None:
        single = single.select(*columns)
        repeated = repeated.select(*columns, _content(SNAPSHOT_COLUMNS).alias("_content"))
    distinct_rows = with_match_key(repeated.dropDuplicates()).drop("_content")
    variants = distinct_rows.groupBy("period_name", KEY_ID, KEY_TEXT).agg(F.count(F.lit(1)).alias("_variants"))
    flagged = distinct_rows.join(variants, ["period_name", KEY_ID, KEY_TEXT]).drop(KEY_ID, KEY_TEXT)
    return single.withColumn("_variants", F.lit(1).cast("long")).unionByName(flagged)


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored rows, quarantined rows with a reason) from :func:`flag_snapshot_rows` output."""
    stored = flagged.where(F.col("_variants") == 1).select(*SNAPSHOT_COLUMNS)
    quarantine = flagged.where(F.col("_variants") > 1).select(
        *SNAPSHOT_COLUMNS, F.lit("conflicting rows share one match key").alias("reason"))
    return stored, quarantine


def narrow_snapshot(source: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The given columns of the rows that :func:`prepare_snapshot` stores."""
    return flag_snapshot_rows(source, columns=columns).where(F.col("_variants") == 1).select(*columns)


def prepare_snapshot(source: DataFrame, periods: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split source rows of the requested periods into stored rows and quarantine.

    Exact repeated rows are kept once. Rows whose match key occurs with
    differing content within a period are all set aside with a reason, so that
    every stored period has unique match keys. Returns ``(stored, quarantine)``.
    """
    return split_flagged(flag_snapshot_rows(source, periods))


def loaded_periods_of(source: DataFrame) -> DataFrame:
    """Periods that a full load of ``source`` would mark as loaded."""
    return source.select("period_name").distinct()


# --------------------------------------------------------------------------
# The diff of each period against its predecessor
# --------------------------------------------------------------------------

def period_targets(periods: DataFrame, calendar: DataFrame, loaded: DataFrame) -> DataFrame:
    """(P, Q, P's calendar attributes, whether Q was loaded) for each period P.

    Bounded by the number of calendar months, so it is broadcast to the joins.
    """
    loaded_q = loaded.select(F.col("period_name").alias("prev_period_name"), F.lit(True).alias("q_loaded"))
    return (
        periods.select("period_name").distinct()
        .join(calendar, "period_name", "left")
        .join(loaded_q, "prev_period_name", "left")
        .select(
            "period_name", "prev_period_name", *[F.col(c).alias("p_" + c) for c in CALENDAR_COLUMNS],
            F.coalesce(F.col("q_loaded"), F.lit(False)).alias("q_loaded"),
        )
    )


def _is_whole(stored: DataFrame) -> bool:
    return set(SNAPSHOT_COLUMNS) <= set(stored.columns)


def _diff(stored: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer join of P rows with Q rows shifted onto P, on (P, match key).

    Columns: P, q_loaded, P calendar, ``cur`` and ``prv`` structs (NULL when
    that side is missing). The structs and the calendar hold only the snapshot
    columns that ``stored`` has; of a whole snapshot only ``KIND_COLUMNS``. If it is
    stored in slots, ``cur_slot`` and ``prv_slot`` tell where the rows lie.
    """
    kept = [c for c in SNAPSHOT_COLUMNS if c in (KIND_COLUMNS if _is_whole(stored) else stored.columns)]
    t = F.broadcast(targets.drop(*["p_" + c for c in CALENDAR_COLUMNS if c not in kept]))
    if KEY_ID not in stored.columns:
        stored = with_match_key(stored)

    def place(side: str) -> list[Column]:
        return [F.col(SLOT).alias(f"{side}_slot")] if SLOT in stored.columns else []

    cur = (
        stored
        .join(t, "period_name", "left_semi")
        .select(
            F.col("period_name").alias("_p"), F.col(KEY_ID), F.col(KEY_TEXT),
            F.struct(*kept).alias("cur"), *place("cur"),
        )
    )
    prv = (
        stored
        .join(t.where("q_loaded").select(F.col("prev_period_name").alias("period_name"),
                                         F.col("period_name").alias("_p")), "period_name")
        .select("_p", KEY_ID, KEY_TEXT, F.struct(*kept).alias("prv"), *place("prv"))
    )
    joined = cur.join(prv, ["_p", KEY_ID, KEY_TEXT], "full_outer")
    return joined.join(t.withColumnRenamed("period_name", "_p"), "_p", "left")


def _movement_row_columns(d: DataFrame) -> DataFrame:
    """Turns diff rows into movement rows (delta rows and reversal rows)."""
    cur_present = F.col("cur").isNotNull()
    prv_hc = F.col("prv.actual_headcount")
    reversal = ~cur_present & prv_hc.isNotNull() & (prv_hc != 0)
    cur_hc = F.col("cur.actual_headcount")
    delta = (
        F.when(cur_present & F.col("q_loaded"), F.coalesce(cur_hc - prv_hc, cur_hc))
        .when(reversal, -prv_hc)
        .cast(HEAD)
    )
    kept = {*d.schema["cur"].dataType.names, "cause", "gl_actual_headcount_delta"}
    out = []
    for c in [c for c in SNAPSHOT_COLUMNS if c in kept]:
        if c == "period_name":
            expr = F.col("_p")
        elif c in CALENDAR_COLUMNS:
            expr = F.when(cur_present, F.col("cur." + c)).otherwise(F.col("p_" + c))
        elif c == "actual_headcount":
            expr = F.when(cur_present, cur_hc).otherwise(F.lit(0).cast(HEAD))
        elif c == "data_type":
            expr = F.when(cur_present, F.col("cur.data_type")).otherwise(F.lit(config.REVERSAL_DATA_TYPE))
        elif c == "cause":
            expr = F.lit(None).cast("string")
        elif c == "gl_actual_headcount_delta":
            expr = delta
        else:
            expr = F.when(cur_present, F.col("cur." + c)).otherwise(F.col("prv." + c))
        out.append(expr.alias(c))
    if "cur_slot" in d.columns:
        out.append(F.when(cur_present, F.col("cur_slot")).otherwise(F.col("prv_slot")).alias(SLOT))
    return d.where(cur_present | reversal).select(
        *out, F.col("q_loaded").alias("_q_loaded"), (~cur_present).alias("_is_reversal"),
        F.when(cur_present, F.col("_p")).otherwise(F.col("prev_period_name")).alias("_from"))


def _person_facts(d: DataFrame) -> DataFrame:
    """One row per (P, person): change flag, presence and profile of both months.

    Each diff row contributes its P side and its Q side; one aggregate then
    yields the person's profile in P and in Q and whether any of their movement
    rows changed. Rows without a person are dropped before the shuffle, so the
    many manual-load rows cannot pile up on one NULL key.
    """
    cur_present = F.col("cur").isNotNull()
    prv_hc = F.col("prv.actual_headcount")
    reversal = ~cur_present & prv_hc.isNotNull() & (prv_hc != 0)
    cur_hc = F.col("cur.actual_headcount")
    delta = F.when(cur_present & F.col("q_loaded"), F.coalesce(cur_hc - prv_hc, cur_hc)).when(reversal, -prv_hc)

    def side(name: str, moved: Column) -> Column:
        r = F.col(name)
        return F.when(r.isNotNull(), F.struct(
            F.lit(name).alias("side"),
            r["party_id"].alias("party_id"),
            is_live(r["data_type"]).alias("live"),
            r["is_intern"].alias("is_intern"),
            r["is_maternity"].alias("is_maternity"),
            r["is_outstaff"].alias("is_outstaff"),
            r["actual_headcount"].alias("hc"),
            F.split(r["bp_list"], ";").alias("tokens"),
            moved.alias("moved"),
        ))

    moved_cur = F.coalesce(delta != 0, F.lit(False)) & cur_present
    moved_prv = F.coalesce(delta != 0, F.lit(False)) & reversal
    contributions = (
        d.select("_p", "q_loaded", F.explode(F.array(side("cur", moved_cur), side("prv", moved_prv))).alias("c"))
        .where(F.col("c").isNotNull() & F.col("c.party_id").isNotNull())
        .select("_p", "q_loaded", "c.*")
    )

    def live_on(s: str) -> Column:
        return (F.col("side") == s) & F.col("live")

    def live_sum(s: str, col: str) -> Column:
        return F.sum(F.when(live_on(s), F.col(col)))

    def live_tokens(s: str) -> Column:
        toks = F.flatten(F.collect_set(F.when(live_on(s), F.col("tokens"))))
        return F.array_sort(F.array_distinct(F.filter(toks, lambda x: x != "")))

    return (
        contributions.groupBy("_p", "party_id")
        .agg(
            F.max("q_loaded").alias("q_loaded"),
            F.max("moved").alias("changed"),
            F.max(live_on("cur")).alias("live_p"),
            F.max(live_on("prv")).alias("live_q"),
            live_sum("cur", "is_intern").alias("intern_c"),
            live_sum("prv", "is_intern").alias("intern_p"),
            live_sum("cur", "is_maternity").alias("maternity_c"),
            live_sum("prv", "is_maternity").alias("maternity_p"),
            live_sum("cur", "is_outstaff").alias("outstaff_c"),
            live_sum("prv", "is_outstaff").alias("outstaff_p"),
            live_sum("cur", "hc").alias("hc_c"),
            live_sum("prv", "hc").alias("hc_p"),
            live_tokens("cur").alias("tokens_c"),
            live_tokens("prv").alias("tokens_p"),
        )
        .withColumnRenamed("_p", "period_name")
    )


def _transition_cause() -> Column:
    """First matching transition rule; a comparison with NULL is false."""
    ic, ip = F.col("intern_c"), F.col("intern_p")
    mc, mp = F.col("maternity_c"), F.col("maternity_p")
    oc, op = F.col("outstaff_c"), F.col("outstaff_p")
    t_c, t_p = F.col("tokens_c"), F.col("tokens_p")

    def true(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(true((ic == 0) & (ip > 0)), config.CAUSE_INTERN_TO_STAFF)
        .when(true((ic > 0) & (ip == 0)), config.CAUSE_STAFF_TO_INTERN)
        .when(true((mc > 0) & (mp == 0)), config.CAUSE_MATERNITY_START)
        .when(true((mc == 0) & (mp > 0)), config.CAUSE_MATERNITY_END)
        .when(true((oc == 0) & (op > 0)), config.CAUSE_OUTSTAFF_TO_STAFF)
        .when(true((oc > 0) & (op == 0)), config.CAUSE_STAFF_TO_OUTSTAFF)
        .when(true(F.col("hc_c") != F.col("hc_p")), config.CAUSE_HEADCOUNT_CHANGE)
        .when(true((F.size(t_c) > 0) & (t_c == t_p)), config.CAUSE_TRANSFER_WITH_BUDGET)
        .otherwise(config.CAUSE_TRANSFER_WITHOUT_BUDGET)
    )


def _person_causes(facts: DataFrame) -> DataFrame:
    """Adds hire / termination / transition flags and the base cause."""
    changed = F.col("q_loaded") & F.coalesce(F.col("changed"), F.lit(False))
    is_termination = changed & ~F.coalesce(F.col("live_p"), F.lit(False))
    is_hire = changed & ~F.coalesce(F.col("live_q"), F.lit(False))
    return facts.withColumns({
        "is_termination": is_termination,
        "is_hire": is_hire,
        "base_cause": F.when(is_termination, config.CAUSE_TERMINATION)
        .when(is_hire, config.CAUSE_HIRE)
        .when(changed, _transition_cause()),
    })


def _position_kinds(moves: DataFrame, position_statuses: DataFrame) -> DataFrame:
    """Replacement or new position per (P, person), from statuses valid at month end."""
    posts = (
        moves.where(F.col("party_id").isNotNull())
        .select(F.col("period_name"), "party_id", "assignment_id", "position_id")
        .distinct()
        # The period's own month end: a row's may be wrong.
        .withColumn("month_end", F.last_day(F.try_to_timestamp(F.concat("period_name", F.lit("-01")), F.lit("yyyy-MM-dd"))))
    )
    st = position_statuses.select("assignment_id", "position_id", "bp_status_code", "date_from", "date_to")
    matched = posts.join(st, ["assignment_id", "position_id"]).where(
        (F.col("date_from") <= F.col("month_end")) & (F.col("month_end") <= F.col("date_to")))
    hit = F.instr(F.upper(F.col("bp_status_code")), config.REPLACEMENT_MARKER)
    return (
        matched.groupBy("period_name", "party_id")
        .agg(F.sum(hit).alias("_hits"))
        .select(
            "period_name", "party_id",
            F.when(F.col("_hits").isNull() | (F.col("_hits") > 0), config.POSITION_REPLACEMENT)
            .otherwise(config.POSITION_NEW).alias("position_kind"),
        )
    )


#: Parts into which a month's whole rows are dealt when they are to be written by month.
PARTS_A_MONTH = 8


@contextmanager
def _co_partition_on_subset(spark):
    """Within the block, join sides partitioned on a subset of the join keys need no shuffle."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


class Movement:
    """Lazily built pieces of the movement of a set of periods.

    ``stored`` is the stored snapshot (unique match keys per period), or those of its
    columns that the caller needs: ``DELTA_COLUMNS`` for the rows' deltas,
    ``CAUSE_COLUMNS`` for people's causes, ``KIND_COLUMNS`` for the whole cause;
    ``loaded`` the periods that were loaded (possibly empty) and ``periods`` the
    months P to compute (default: every loaded month).

    A whole snapshot is stored in slots, so that its rows get their deltas and causes
    where they lie, without a shuffle or a sort of whole rows.
    """

    def __init__(self, stored: DataFrame, ledger_periods: DataFrame, position_statuses: DataFrame,
                 loaded: DataFrame, periods: DataFrame | None = None, materialize: bool = True):
        self._slots = None
        if materialize and _is_whole(stored) and KEY_ID not in stored.columns:
            stored, self._slots = stored_in_slots(stored, "snapshot", "period_name")
        self.stored = stored
        self.position_statuses = position_statuses
        self.calendar = previous_period(ledger_periods)
        self.targets = period_targets(loaded if periods is None else periods, self.calendar, loaded)
        if materialize:
            self.targets = stored_once(self.targets, "months")
        diff = _diff(stored, self.targets)
        # The diff feeds the movement rows, the person causes and the position
        # kinds; it is stored, so that the join is computed once for all three.
        if KEY_ID in stored.columns:
            # A snapshot stored bucketed by match key: let the join on
            # (period, key) use the buckets instead of shuffling both months.
            with _co_partition_on_subset(stored.sparkSession):
                self._diff = stored_once(diff, "headcount_diff") if materialize else diff
        else:
            self._diff = stored_once(diff, "headcount_diff") if materialize else diff

    def _changes(self) -> DataFrame:
        """The movement rows with no more snapshot columns than the diff has."""
        return _movement_row_columns(self._diff)

    def _whole(self, changes: DataFrame, by_month: bool = False) -> DataFrame:
        """Adds the snapshot columns that the diff left out, from the stored row behind each change.

        The row behind a reversal is one of the month before, and gets the calendar of its
        new month. Only a snapshot that isn't stored in slots has its whole rows shuffled;
        with ``by_month`` each task then gets the rows of few months, as it does from slots,
        so it can write them without another shuffle.
        """
        if not _is_whole(self.stored):
            return changes
        own = ["period_name", "cause", "gl_actual_headcount_delta", "_q_loaded", "_is_reversal"]
        keys = ["_from", KEY_ID, KEY_TEXT]
        if self._slots:
            keys.append(SLOT)
        changes = with_match_key(changes).select(*keys, *own)
        rows = with_match_key(self.stored).drop("cause", "gl_actual_headcount_delta").withColumnRenamed("period_name", "_from")
        if self._slots:
            changes = changes.repartition(self._slots, SLOT).hint("shuffle_hash")
        elif by_month:
            part = F.pmod(F.xxhash64(KEY_ID, KEY_TEXT), F.lit(PARTS_A_MONTH))
            keys = ["_from", "_part", *keys[1:]]
            rows = rows.withColumn("_part", part).repartition("_from", "_part")
            # Hashed, so that the whole rows needn't be sorted.
            changes = changes.withColumn("_part", part).repartition("_from", "_part").hint("shuffle_hash")
        months = F.broadcast(self.targets.select("period_name", *["p_" + c for c in CALENDAR_COLUMNS]))
        reversal = F.col("_is_reversal")
        whole = rows.join(changes, keys).join(months, "period_name", "left").withColumns({
            **{c: F.when(reversal, F.col("p_" + c)).otherwise(F.col(c)) for c in CALENDAR_COLUMNS},
            "actual_headcount": F.when(reversal, F.lit(0).cast(HEAD)).otherwise(F.col("actual_headcount")),
            "data_type": F.when(reversal, F.lit(config.REVERSAL_DATA_TYPE)).otherwise(F.col("data_type")),
        }).select(*SNAPSHOT_COLUMNS, "_q_loaded", "_is_reversal")
        if not self._slots or by_month:
            return whole
        # Stored, since a caller would plan the join without the setting that spares the shuffle.
        with _co_partition_on_subset(whole.sparkSession):
            return stored_once(whole, "movement")

    def rows(self) -> DataFrame:
        """Delta rows plus reversal rows, before causes (with helper columns)."""
        return self._whole(self._changes())

    def reversals(self) -> DataFrame:
        return self._whole(self._changes().where("_is_reversal"))

    def periods_with_rows(self) -> set[str]:
        """Months whose movement has at least one row (a small set, read from the diff)."""
        return {r.period_name for r in self._changes().select("period_name").distinct().collect()}

    def persons(self) -> DataFrame:
        """Per (P, person): change flag, profiles and the base cause."""
        return _person_causes(_person_facts(self._diff))

    def position_kinds(self) -> DataFrame:
        return _position_kinds(self._changes(), self.position_statuses)

    def movement(self, manual_adjustments: bool = False, by_month: bool = False) -> DataFrame:
        """Movement rows with their causes, in snapshot column order.

        ``by_month`` deals them by month, to be written so; plan that write within
        :func:`_co_partition_on_subset`.
        """
        persons = (
            self.persons().where(F.col("base_cause").isNotNull())
            .join(self.position_kinds(), ["period_name", "party_id"], "left")
            .select(
                "period_name", F.col("party_id").alias("_person"),
                F.when(F.col("position_kind").isNull(), F.col("base_cause"))
                .otherwise(F.concat_ws(" ", "base_cause", "position_kind")).alias("_cause"),
            )
        )
        # Rows without a person never get a cause; spread them over many negative
        # keys (persons are never negative) instead of one NULL key in one task.
        spread = -1 - F.pmod(F.xxhash64("assignment_id", "concat_key"), F.lit(4096))
        rows = (
            self._changes().drop("cause")
            .withColumn("_person", F.coalesce(F.col("party_id"), spread))
            .join(persons, ["period_name", "_person"], "left")
        )
        cause = F.col("_cause")
        if manual_adjustments:
            cause = F.when(
                F.col("party_id").isNull() & F.coalesce(F.col("gl_actual_headcount_delta") != 0, F.lit(False)),
                F.lit(config.CAUSE_MANUAL_ADJUSTMENT)).otherwise(cause)
        rows = self._whole(rows.withColumn("cause", cause), by_month)
        return rows.select(*[c for c in SNAPSHOT_COLUMNS if c in rows.columns])


# --------------------------------------------------------------------------
# Per-operation views over Movement
# --------------------------------------------------------------------------

def headcount_delta(m: Movement) -> DataFrame:
    return m.rows().where(~F.col("_is_reversal")).select(
        "period_name", "assignment_id", "concat_key", "party_id", "actual_headcount", "gl_actual_headcount_delta")


def reversal_rows(m: Movement) -> DataFrame:
    return m.reversals().select(*SNAPSHOT_COLUMNS)


def hires(m: Movement) -> DataFrame:
    return m.persons().where("is_hire").select("period_name", "party_id", F.lit(config.CAUSE_HIRE).alias("cause"))


def terminations(m: Movement) -> DataFrame:
    return m.persons().where("is_termination").select(
        "period_name", "party_id", F.lit(config.CAUSE_TERMINATION).alias("cause"))


def transition_causes(m: Movement) -> DataFrame:
    return (
        m.persons().where(F.col("base_cause").isNotNull() & ~F.col("is_hire") & ~F.col("is_termination"))
        .select("period_name", "party_id", F.col("base_cause").alias("cause"))
    )


def manual_adjustments(m: Movement, enabled: bool = False) -> DataFrame:
    """Rows without a person that moved; off by default, as in the source system."""
    rows = m.rows().where(
        F.col("party_id").isNull() & F.coalesce(F.col("gl_actual_headcount_delta") != 0, F.lit(False)))
    if not enabled:
        rows = rows.where(F.lit(False))
    return rows.select("period_name", "assignment_id", "concat_key", "data_type",
                       F.lit(config.CAUSE_MANUAL_ADJUSTMENT).alias("cause"))


def replacement_suffix(m: Movement) -> DataFrame:
    return m.position_kinds()


def person_profile(stored: DataFrame) -> DataFrame:
    """Per person and month over live rows: flag sums, headcount and budget positions."""
    live = stored.where(is_live(F.col("data_type")) & F.col("party_id").isNotNull())
    tokens = F.flatten(F.collect_set(F.split(F.col("bp_list"), ";")))
    return live.groupBy("period_name", "party_id").agg(
        F.sum("is_intern").alias("intern_sum"),
        F.sum("is_maternity").alias("maternity_sum"),
        F.sum("is_outstaff").alias("outstaff_sum"),
        F.sum("actual_headcount").cast(SUM_HEAD).alias("headcount_sum"),
        F.array_sort(F.array_distinct(F.filter(tokens, lambda x: x != ""))).alias("bp_tokens"),
    )


# --------------------------------------------------------------------------
# Reports over the movement
# --------------------------------------------------------------------------

def cause_code(cause: Column) -> Column:
    """The cause without its position-kind suffix."""
    return F.substring_index(cause, " ", 1)


def movement_by_cause(movement: DataFrame) -> DataFrame:
    return (
        movement.groupBy("period_name", cause_code(F.col("cause")).alias("cause_code"))
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.sum("gl_actual_headcount_delta").cast(SUM_HEAD).alias("delta"))
    )


def headcount_reconciliation(m: Movement, movement: DataFrame) -> DataFrame:
    """Opening + movement = closing, per period whose predecessor was loaded."""
    t = F.broadcast(m.targets.where("q_loaded").select("period_name", "prev_period_name"))
    totals = m.stored.groupBy("period_name").agg(F.sum("actual_headcount").alias("hc"))
    closing = t.join(totals, "period_name", "left").select("period_name", F.col("hc").alias("closing"))
    opening = t.join(totals.withColumnRenamed("period_name", "prev_period_name"), "prev_period_name", "left") \
        .select("period_name", F.col("hc").alias("opening"))
    deltas = movement.groupBy("period_name").agg(F.sum("gl_actual_headcount_delta").alias("delta_sum"))
    zero = F.lit(0).cast(SUM_HEAD)
    out = (
        t.select("period_name").join(opening, "period_name", "left").join(closing, "period_name", "left")
        .join(deltas, "period_name", "left")
        .select(
            "period_name",
            F.coalesce(F.col("opening").cast(SUM_HEAD), zero).alias("opening"),
            F.coalesce(F.col("closing").cast(SUM_HEAD), zero).alias("closing"),
            F.coalesce(F.col("delta_sum").cast(SUM_HEAD), zero).alias("delta_sum"),
        )
    )
    return out.withColumn("gap", (F.col("closing") - F.col("opening") - F.col("delta_sum")).cast(SUM_HEAD))


def headcount_by_department(stored: DataFrame) -> DataFrame:
    live = stored.where(is_live(F.col("data_type")))
    return live.groupBy("period_name", "segment1_name", "leaf_dep_name").agg(
        F.coalesce(F.sum("actual_headcount"), F.lit(0)).cast(SUM_HEAD).alias("headcount"),
        F.countDistinct("party_id").alias("people"),
        F.count(F.lit(1)).alias("row_count"),
    )


def turnover_by_department(m: Movement, movement: DataFrame) -> DataFrame:
    """Hires, terminations and turnover rate per department and month.

    The live headcount of P and of Q (shifted onto P) and the people who were
    hired or left are stacked into one frame and aggregated once per
    (P, department); NULL department names form one group.
    """
    t = F.broadcast(m.targets.where("q_loaded").select("period_name", "prev_period_name"))
    live = m.stored.where(is_live(F.col("data_type"))).select("period_name", "leaf_dep_name", "actual_headcount")
    none = F.lit(None)
    in_p = live.join(t.select("period_name"), "period_name").select(
        "period_name", "leaf_dep_name", F.col("actual_headcount").alias("hc_p"), none.alias("hc_q"),
        none.cast("long").alias("hired"), none.cast("long").alias("left"), F.lit(True).alias("live"))
    in_q = live.withColumnRenamed("period_name", "prev_period_name").join(t, "prev_period_name").select(
        "period_name", "leaf_dep_name", none.alias("hc_p"), F.col("actual_headcount").alias("hc_q"),
        none.cast("long").alias("hired"), none.cast("long").alias("left"), F.lit(True).alias("live"))
    is_rev = F.col("data_type").eqNullSafe(config.REVERSAL_DATA_TYPE)
    cause = F.col("cause")
    movers = movement.where(F.col("party_id").isNotNull() & cause.isNotNull()).join(
        t.select("period_name"), "period_name", "left_semi").select(
        "period_name", "leaf_dep_name", none.alias("hc_p"), none.alias("hc_q"),
        F.when(cause.startswith(config.CAUSE_HIRE) & ~is_rev, F.col("party_id")).alias("hired"),
        F.when(cause.startswith(config.CAUSE_TERMINATION) & is_rev, F.col("party_id")).alias("left"),
        F.lit(False).alias("live"))
    stacked = in_p.unionByName(in_q).unionByName(movers)
    out = stacked.groupBy("period_name", "leaf_dep_name").agg(
        F.countDistinct("hired").alias("hires"),
        F.countDistinct("left").alias("terminations"),
        ((F.coalesce(F.sum("hc_q"), F.lit(0)) + F.coalesce(F.sum("hc_p"), F.lit(0))) / 2)
        .cast(SUM_HEAD).alias("avg_headcount"),
        F.max("live").alias("_has_live"),
    )
    return out.where("_has_live").select(
        "period_name", "leaf_dep_name", "hires", "terminations", "avg_headcount",
        F.when(F.col("avg_headcount") != 0,
               F.round(F.col("terminations").cast("decimal(20,0)") / F.col("avg_headcount"), 6))
        .cast("decimal(38,6)").alias("turnover"),
    )


def hires_by_position_kind(m: Movement, movement: DataFrame) -> DataFrame:
    hired = movement.where(F.col("cause").startswith(config.CAUSE_HIRE) & F.col("party_id").isNotNull()) \
        .select("period_name", "party_id").distinct()
    return (
        hired.join(m.position_kinds(), ["period_name", "party_id"], "left")
        .groupBy("period_name", "position_kind")
        .agg(F.countDistinct("party_id").alias("people"))
    )


def duplicate_snapshot_keys(source: DataFrame) -> DataFrame:
    """Match keys that occur on more than one source row within a month.

    Two aggregations of the rows with a repeated key, with map-side combining: first
    over whole rows (exact copies), then over the key.
    """
    _, repeated = by_repeated_key(source.select(*SNAPSHOT_COLUMNS))
    per_row = repeated.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    keyed = with_match_key(per_row)
    return (
        keyed.groupBy("period_name", KEY_ID, KEY_TEXT)
        .agg(
            F.min("assignment_id").alias("assignment_id"),
            F.min("concat_key").alias("concat_key"),
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select("period_name", "assignment_id", "concat_key", "copies", "variants")
    )


def approx_distinct_people_by_department(source: DataFrame, relative_error: float = 0.01) -> DataFrame:
    live = source.where(is_live(F.col("data_type")) & F.col("party_id").isNotNull())
    return live.groupBy("period_name", "leaf_dep_name").agg(
        F.approx_count_distinct("party_id", rsd=relative_error).cast("double").alias("people_approx"))


def employment_spells(stored: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months in which a person has live headcount.

    Presence is first reduced to one row per (person, month), so each
    person's window holds at most one row per calendar month.
    """
    present = (
        stored.where(is_live(F.col("data_type")) & F.col("party_id").isNotNull()
                     & (F.col("actual_headcount") > 0))
        .select("party_id", "period_name")
        .distinct()
        .withColumn("_m", period_month_index(F.col("period_name")))
    )
    run = F.col("_m") - F.row_number().over(Window.partitionBy("party_id").orderBy("_m"))
    return (
        present.withColumn("_run", run)
        .groupBy("party_id", "_run")
        .agg(
            F.min_by("period_name", "_m").alias("first_period"),
            F.max_by("period_name", "_m").alias("last_period"),
            F.count(F.lit(1)).alias("months"),
        )
        .drop("_run")
    )


def with_source_labels(movement: DataFrame) -> DataFrame:
    """Adds ``cause_label``: the cause as the source HR system writes it (e.g. 'найм замена')."""
    causes = F.create_map(*[F.lit(x) for kv in config.CAUSE_SOURCE_LABELS.items() for x in kv])
    kinds = F.create_map(*[F.lit(x) for kv in config.POSITION_KIND_SOURCE_LABELS.items() for x in kv])
    code = cause_code(F.col("cause"))
    kind = F.when(F.instr(F.col("cause"), " ") > 0, F.substring_index(F.col("cause"), " ", -1))
    label = F.when(kind.isNull(), causes[code]).otherwise(F.concat_ws(" ", causes[code], kinds[kind]))
    return movement.withColumn("cause_label", label)
