"""Monitoring and data-quality queries over feeds and reconciliation results.

All of them are aggregations with a partial (map-side) step, so a hot key or
a busy account is combined before any shuffle.  Where rows must be paired or
ranked across a possibly hot group, the two-level ranking of `ranking` is
used; top-k lists are cut per hash bucket before the final ranking, so no
task ever holds all accounts of a flow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from cuadra.functions import amount_is_malformed, report_label, try_amount
from cuadra.operators import scope as S
from cuadra.operators.matching import KEY
from cuadra.operators.ranking import occurrence_rank
from cuadra.operators.senders import SenderList
from cuadra.plans.flows import FLOWS
from cuadra.plans.multiflow import MultiFlowResult, reconcile_many, routed_rows
from cuadra.schemas import AMOUNT_COLUMN, AMOUNT_TOTAL, CANONICAL_COLUMNS, DATE, FLOW, ID_COLUMN, STAGED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_all(tables: Mapping[str, DataFrame], start=None, end=None, flows=None, dates=None,
                  skip_malformed: bool = False) -> MultiFlowResult:
    """Plan the flows (all four by default) together: one scan per table, one ranking shuffle."""
    specs = [FLOWS[f] for f in flows] if flows else list(FLOWS.values())
    return reconcile_many(tables, specs, start, end, dates, skip_malformed=skip_malformed)


# ----------------------------------------------------------------------------
# Roles of summary statuses
# ----------------------------------------------------------------------------

def _role_of_status() -> Column:
    """Role of a (flow, status) summary row: primary, reversal, survivors, counterpart, ..."""
    expr = None
    for spec in FLOWS.values():
        roles = {
            spec.primary.label: "primary",
            spec.counterpart.label: "counterpart",
            spec.matched_label: "matched",
            spec.counterpart_only_label: "counterpart_only",
            spec.primary_only_label: "primary_only",
        }
        if spec.reversal:
            roles[spec.reversal.label] = "reversal"
        if spec.survivors_label:
            roles[spec.survivors_label] = "survivors"
        for status, role in roles.items():
            cond = (F.col(FLOW) == spec.name) & (F.col("status") == status)
            expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


def _role_totals(summary: DataFrame) -> DataFrame:
    roles = ["primary", "reversal", "survivors", "counterpart", "matched", "counterpart_only", "primary_only"]
    s = summary.withColumn("_role", _role_of_status())
    aggs = []
    for role in roles:
        aggs.append(F.sum(F.when(F.col("_role") == role, F.col("total"))).alias(f"{role}_total"))
        aggs.append(F.sum(F.when(F.col("_role") == role, F.col("amount"))).alias(f"{role}_amount"))
        aggs.append(F.max(F.when(F.col("_role") == role, F.lit(1))).alias(f"{role}_present"))
    return s.groupBy(FLOW, DATE).agg(*aggs)


def _role_total(role: str) -> Column:
    """A role's row total, 0 when the status is absent."""
    return F.coalesce(F.col(f"{role}_total"), F.lit(0)).cast("long")


def _role_amount(role: str) -> Column:
    """A role's amount, 0 when absent or NULL."""
    return F.coalesce(F.col(f"{role}_amount"), F.lit(0).cast(AMOUNT_TOTAL))


def _has_reversals() -> Column:
    return F.col(FLOW).isin(*[s.name for s in FLOWS.values() if s.reversal])


def summary_balance_check(summary: DataFrame) -> DataFrame:
    """Per flow and date: gaps between source stages and outcomes (0 when balanced)."""
    t = _role_totals(summary)
    z = _role_total
    primary = F.when(_has_reversals(), z("survivors")).otherwise(z("primary"))
    p_gap = (primary - z("matched") - z("primary_only")).cast("long")
    c_gap = (z("counterpart") - z("matched") - z("counterpart_only")).cast("long")
    r_gap = F.when(_has_reversals(), z("primary") - z("reversal") - z("survivors")).cast("long")
    return t.select(FLOW, DATE, p_gap.alias("primary_gap"), c_gap.alias("counterpart_gap"),
                    r_gap.alias("reversal_gap"), ((p_gap == 0) & (c_gap == 0)).alias("balanced"))


def daily_match_rates(summary: DataFrame) -> DataFrame:
    """Share of primary and counterpart rows that matched, per flow and date."""
    t = _role_totals(summary)
    z = _role_total
    primary = F.when(_has_reversals(), z("survivors")).otherwise(z("primary"))
    amount = _role_amount
    return t.select(
        FLOW, DATE, primary.alias("primary_rows"), z("counterpart").alias("counterpart_rows"),
        z("matched").alias("matched_rows"),
        F.when(primary != 0, z("matched") / primary).alias("primary_match_rate"),
        F.when(z("counterpart") != 0, z("matched") / z("counterpart")).alias("counterpart_match_rate"),
        (amount("counterpart_only") + amount("primary_only")).cast(AMOUNT_TOTAL).alias("unmatched_amount"),
    )


def monthly_control_totals(summary: DataFrame) -> DataFrame:
    """Daily control totals rolled up per flow, calendar month and status."""
    return (
        summary.withColumn("month", F.date_format(DATE, "yyyy-MM"))
        .groupBy(FLOW, "month", "status")
        .agg(F.sum("total").cast("long").alias("total"), F.sum("amount").cast(AMOUNT_TOTAL).alias("amount"),
             F.countDistinct(DATE).alias("days"), F.min("ord").alias("ord"))
    )


def count_written(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Detail and summary rows per flow and date, for every flow and date with a summary."""
    s = summary.groupBy(FLOW, DATE).agg(F.count(F.lit(1)).alias("inserted_summary"))
    d = detail.groupBy(FLOW, DATE).agg(F.count(F.lit(1)).alias("inserted_detail"))
    return s.join(d, [FLOW, DATE], "left").select(
        FLOW, DATE, F.coalesce("inserted_detail", F.lit(0)).cast("long").alias("inserted_detail"),
        F.col("inserted_summary").cast("long"))


def list_report_flows(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """The flows with stored detail or summary rows on each date."""
    return (detail.select(DATE, FLOW).unionByName(summary.select(DATE, FLOW))
            .where(F.col(FLOW).isNotNull()).distinct())


def report_labels(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Each stored flow name with its report file label."""
    names = detail.select(FLOW).unionByName(summary.select(FLOW)).where(F.col(FLOW).isNotNull()).distinct()
    return names.withColumn("label", report_label(FLOW))


def daily_report_names(detail: DataFrame) -> DataFrame:
    """Names of the daily detail reports: one per flow and date with rows."""
    pairs = detail.select(FLOW, DATE).distinct()
    return pairs.select(F.concat(F.lit("DETAIL_"), report_label(FLOW), F.lit("_"),
                                 F.date_format(DATE, "yyyy-MM-dd"), F.lit(".csv")).alias("file_name"))


# ----------------------------------------------------------------------------
# Unmatched detail
# ----------------------------------------------------------------------------

def _primary_only_statuses() -> list[str]:
    return [s.primary_only_label for s in FLOWS.values()]


def _counterpart_only_statuses() -> list[str]:
    return [s.counterpart_only_label for s in FLOWS.values()]


def unmatched_side() -> Column:
    """'P' for primary-only detail rows, 'C' for counterpart-only ones, NULL for matched ones."""
    return (F.when(F.col("status").isin(*_primary_only_statuses()), F.lit("P"))
            .when(F.col("status").isin(*_counterpart_only_statuses()), F.lit("C")))


def unmatched(detail: DataFrame) -> DataFrame:
    """Unmatched detail rows with `unmatched_side` 'P' (primary-only) or 'C' (counterpart-only)."""
    return detail.withColumn("unmatched_side", unmatched_side()).where(F.col("unmatched_side").isNotNull())


def top_unmatched_accounts(detail: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """The k origin accounts with the largest unmatched amount per flow.

    Accounts are totalled with a partial aggregate, cut to the top k inside
    each of `buckets` hash buckets, and only those candidates are ranked per
    flow; the result is exact because every global top-k account is in its
    bucket's top k.
    """
    u = unmatched(detail).where(F.col("origin_account").isNotNull() & F.col("amount").isNotNull())
    per_account = u.groupBy(FLOW, "origin_account").agg(
        F.count(F.lit(1)).alias("unmatched_rows"),
        F.sum(F.col("amount").cast(AMOUNT_TOTAL)).alias("unmatched_amount"))
    order = [F.col("unmatched_amount").desc(), F.col("origin_account").asc()]
    bucket = F.pmod(F.xxhash64("origin_account"), F.lit(buckets))
    local = per_account.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(FLOW, "_b").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(FLOW).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        FLOW, F.col("rank").cast("int"), "origin_account", F.col("unmatched_rows").cast("long"),
        F.col("unmatched_amount").cast(AMOUNT_TOTAL))


def amount_mismatch_candidates(detail: DataFrame) -> DataFrame:
    """Unmatched rows of both sides sharing flow, date and id but no amount."""
    u = unmatched(detail).where(F.col("id").isNotNull() & F.col("amount").isNotNull())
    is_p = F.col("unmatched_side") == "P"
    per_amount = u.groupBy(FLOW, DATE, "id", "amount").agg(
        F.count(F.when(is_p, 1)).alias("p_rows"), F.count(F.when(~is_p, 1)).alias("c_rows"))
    dec = F.col("amount").cast(AMOUNT_TOTAL)
    per_id = per_amount.groupBy(FLOW, DATE, "id").agg(
        F.sum("p_rows").alias("primary_rows"), F.sum("c_rows").alias("counterpart_rows"),
        F.sum(dec * F.col("p_rows")).alias("primary_amount"), F.sum(dec * F.col("c_rows")).alias("counterpart_amount"),
        F.max(((F.col("p_rows") > 0) & (F.col("c_rows") > 0)).cast("int")).alias("_common"))
    return per_id.where((F.col("primary_rows") > 0) & (F.col("counterpart_rows") > 0) & (F.col("_common") == 0)).select(
        FLOW, DATE, "id", F.col("primary_rows").cast("long"), F.col("counterpart_rows").cast("long"),
        F.col("primary_amount").cast(AMOUNT_TOTAL), F.col("counterpart_amount").cast(AMOUNT_TOTAL),
        (F.col("counterpart_amount") - F.col("primary_amount")).cast(AMOUNT_TOTAL).alias("difference"))


def cross_date_late_matches(detail: DataFrame, max_days: int = 3) -> DataFrame:
    """Unmatched rows whose counterpart landed 1 to `max_days` business days away.

    Within each (flow, id, amount) the k-th primary-only row by date pairs with
    the k-th counterpart-only row.  Rows are first counted per date (a partial
    aggregate, so a hot id costs one row per date), each date then covers a
    range of positions on its side, and a pair exists for every position two
    overlapping ranges share.
    """
    u = unmatched(detail).where(F.col("id").isNotNull() & F.col("amount").isNotNull())
    per_date = u.groupBy(FLOW, "unmatched_side", "id", "amount", DATE).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(FLOW, "unmatched_side", "id", "amount").orderBy(DATE).rowsBetween(
        Window.unboundedPreceding, 0)
    ranged = per_date.withColumn("_hi", F.sum("_n").over(upto)).withColumn("_lo", F.col("_hi") - F.col("_n") + 1)
    keys = [FLOW, "id", "amount"]
    p = ranged.where(F.col("unmatched_side") == "P").select(
        *keys, F.col(DATE).alias("primary_date"), F.col("_lo").alias("p_lo"), F.col("_hi").alias("p_hi"))
    c = ranged.where(F.col("unmatched_side") == "C").select(
        *keys, F.col(DATE).alias("counterpart_date"), F.col("_lo").alias("c_lo"), F.col("_hi").alias("c_hi"))
    days = F.datediff("counterpart_date", "primary_date")
    shared = F.least("p_hi", "c_hi") - F.greatest("p_lo", "c_lo") + 1
    pairs = (p.join(c, keys).where((shared > 0) & (F.abs(days) >= 1) & (F.abs(days) <= max_days))
             .select(*keys, "primary_date", "counterpart_date", days.cast("int").alias("days"), shared.alias("_pairs")))
    return pairs.select(FLOW, "id", "amount", "primary_date", "counterpart_date", "days",
                        F.explode(F.sequence(F.lit(1), F.col("_pairs").cast("int"))).alias("_k")).drop("_k")


def approx_amount_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of matched and unmatched amounts per flow and month."""
    outcome = F.when(F.col("status").contains("NOT MATCHED"), F.lit("unmatched")).otherwise(F.lit("matched"))
    d = detail.where(F.col("amount").isNotNull()).withColumn("outcome", outcome).withColumn(
        "month", F.date_format(DATE, "yyyy-MM"))
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return d.groupBy(FLOW, "month", "outcome").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        FLOW, "month", "outcome", F.col("rows").cast("long"), F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"))


# ----------------------------------------------------------------------------
# Feed-level checks
# ----------------------------------------------------------------------------


def flow_side_rows(tables: Mapping[str, DataFrame], roles=("P", "R", "C")) -> DataFrame:
    """Normalised in-scope rows of every flow side, with `reconciliation` and `role`.

    Each staged table is scanned once; rows are routed to the flow sides whose
    scope they meet (see `multiflow.routed_rows`).
    """
    specs = list(FLOWS.values())
    senders = SenderList.from_switch_log(tables["ebra_raw"])
    rows = routed_rows(tables, specs, senders, tuple(roles))
    role = F.when(F.col("side") == "P", F.lit("primary")).when(F.col("side") == "R", F.lit("reversal")) \
        .otherwise(F.lit("counterpart"))
    return rows.withColumn("role", role).drop("side")


def approx_distinct_accounts_by_flow_date(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct origin accounts of each flow's primary rows per date."""
    rows = flow_side_rows(tables, roles=("P",))
    return rows.groupBy(FLOW, DATE).agg(
        F.approx_count_distinct("origin_account", rsd).cast("double").alias("accounts"))


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("id").isNotNull() & F.col("amount").isNotNull())


def closed_form_outcome_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per flow and key: n, r, m and the outcome counts of the matching rule."""
    counts = _keyed(flow_side_rows(tables)).groupBy(FLOW, *KEY).agg(
        *[F.count(F.when(F.col("role") == role, 1)).cast("long").alias(a)
          for role, a in (("primary", "n"), ("reversal", "r"), ("counterpart", "m"))])
    n, r, m = F.col("n"), F.col("r"), F.col("m")
    surv = F.greatest(n - r, F.lit(0))
    matched = F.greatest(F.least(n, m) - r, F.lit(0))
    return counts.select(FLOW, *KEY, "n", "r", "m", surv.alias("survivors"), matched.alias("matched"),
                         (surv - matched).alias("primary_only"), (m - matched).alias("counterpart_only"))


def duplicate_key_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Match-key groups with two or more in-scope rows, per flow and side, and their exact repeats."""
    rows = _keyed(flow_side_rows(tables)).withColumnRenamed("role", "side")
    copies = rows.groupBy(FLOW, "side", *CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    groups = copies.groupBy(FLOW, "side", *KEY).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return groups.where(F.col("rows") >= 2).withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows"))


def orphan_reversals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Approved in-scope reversals that cancel no original on their business date.

    A reversal of rank k cancels the original of rank k, so it is an orphan when
    k exceeds the key's original count, or its id or amount is NULL.  Ranks come
    from the two-level ranking, with the flow as part of the group.
    """
    originals = _keyed(flow_side_rows(tables, roles=("P",)))
    on_date = originals.groupBy(FLOW, *KEY).agg(F.count(F.lit(1)).alias("_n_date"))
    any_date = originals.groupBy(FLOW, "id", "amount").agg(F.count(F.lit(1)).alias("_n_all"))
    reversals = flow_side_rows(tables, roles=("R",)).where(F.col(FLOW).isin(
        *[s.name for s in FLOWS.values() if s.reversal is not None]))
    ranked = occurrence_rank(reversals, [FLOW, *KEY], size_col=None)
    j = ranked.join(on_date, [FLOW, *KEY], "left").join(any_date, [FLOW, "id", "amount"], "left")
    n_date = F.coalesce(F.col("_n_date"), F.lit(0))
    orphan = F.col("id").isNull() | F.col("amount").isNull() | (F.col("rn") > n_date)
    return j.where(orphan).select(
        FLOW, *KEY, "rn", (F.coalesce(F.col("_n_all"), F.lit(0)) - n_date > 0).alias("original_elsewhere"))


def hot_match_keys(tables: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Ids holding at least `min_share` of a date's transfer-matching rows."""
    rows = flow_side_rows(tables, roles=("P", "C")).where(F.col(FLOW).isin(S.INCOMING_EFT, S.OUTGOING_EFT))
    per_amount = rows.groupBy(DATE, "id", "amount").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_amount.groupBy(DATE, "id").agg(F.sum("_n").alias("rows"),
                                                F.count("amount").alias("distinct_amounts"))
    per_date = per_amount.groupBy(DATE).agg(F.sum("_n").alias("_date_rows"))
    share = F.col("rows") / F.col("_date_rows")
    return per_id.join(per_date, DATE).where(share >= min_share).select(
        DATE, "id", F.col("rows").cast("long"), F.col("distinct_amounts").cast("long"),
        share.cast("double").alias("share"))


def unrouted_feed_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Approved switch-log and processor rows that belong to no flow, by reason."""
    parts = []
    for name, side in (("ebra_raw", "EBRA"), ("ebrv_raw", "EBRV")):
        df = tables[name]
        ok = S.approved("0210" if side == "EBRA" else "0430")
        parts.append(df.where(F.coalesce(ok, F.lit(False)) & S.switch_log_flow(side).isNull()).select(
            F.lit(side).alias("side"), DATE, S.unrouted_switch_log_reason(side).alias("reason"),
            F.col("amount").alias("_amount")))
    parts.append(tables["sctef_raw"].where(S.processor_flow().isNull()).select(
        F.lit("SCTEF").alias("side"), DATE, F.lit("UNKNOWN PROCESS CODE").alias("reason"),
        F.col("txn_amt").alias("_amount")))
    return _union(parts).groupBy("side", DATE, "reason").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(try_amount("_amount").cast(AMOUNT_TOTAL)).cast(AMOUNT_TOTAL).alias("amount_text_sum"))


def in_scope_of_a_flow(table: str) -> Column:
    """Whether any flow would take a row of a staged table."""
    if table == "ebra_raw":
        return S.switch_log_flow("EBRA").isNotNull()
    if table == "ebrv_raw":
        return S.switch_log_flow("EBRV").isNotNull()
    if table == "sctef_raw":
        return S.processor_flow().isNotNull()
    return F.lit(True)


def quarantine_malformed_amounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Staged rows whose amount is present but not a whole number, with feed and scope."""
    parts = []
    for table in STAGED_COLUMNS:
        amount = AMOUNT_COLUMN[table]
        parts.append(tables[table].where(amount_is_malformed(amount)).select(
            F.lit(table).alias("feed"), DATE, F.col(ID_COLUMN[table]).alias("raw_id"),
            F.col(amount).alias("raw_amount"), in_scope_of_a_flow(table).alias("in_scope")))
    return _union(parts)


def feed_volume_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Daily rows, repeated rows, NULL and unset ids and amounts of each staged feed."""
    parts = []
    for table, columns in STAGED_COLUMNS.items():
        id_col, amount = ID_COLUMN[table], AMOUNT_COLUMN[table]
        distinct = tables[table].groupBy(*columns, DATE).agg(F.count(F.lit(1)).alias("_n"))
        n = F.col("_n")
        parts.append(distinct.groupBy(DATE).agg(
            F.sum(n).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col(id_col).isNull(), n).otherwise(0)).alias("null_ids"),
            F.sum(F.when(F.col(id_col).rlike("^0+$"), n).otherwise(0)).alias("zero_ids"),
            F.sum(try_amount(amount).cast(AMOUNT_TOTAL) * n).alias("amount_sum"),
            F.sum(F.when(amount_is_malformed(amount), n).otherwise(0)).alias("bad_amounts"),
        ).withColumn("feed", F.lit(table)))
    return _union(parts).select(
        "feed", DATE, *[F.col(c).cast("long").alias(c) for c in ("rows", "distinct_rows", "null_ids", "zero_ids")],
        F.col("amount_sum").cast(AMOUNT_TOTAL), F.col("bad_amounts").cast("long"))


def late_delivered_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose own transaction date lies before the business date of their file."""
    def parsed(c: Column) -> Column:
        return F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd")))
    parts = [tables["ebra_raw"].select(F.lit("ebra_raw").alias("feed"), DATE,
                                       parsed(F.substring("timestamp", 1, 8)).alias("_tx"))]
    for table in ("rdap_1172_raw", "rdap_1178_raw"):
        parts.append(tables[table].select(F.lit(table).alias("feed"), DATE, parsed(F.col("transaction_date")).alias("_tx")))
    lag = F.datediff(F.col(DATE), F.col("_tx"))
    return (_union(parts).where(F.col("_tx").isNotNull()).withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") >= 1).groupBy("feed", DATE, "lag_days")
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def sender_exclusion_impact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per date and side: outgoing approved candidates, how many the internal-sender list removes, and their amount."""
    senders = SenderList.from_switch_log(tables["ebra_raw"])
    parts = []
    for name, side in (("ebra_raw", "EBRA"), ("ebrv_raw", "EBRV")):
        ok = S.approved_original() if side == "EBRA" else S.approved_reversal()
        cand = tables[name].where(ok & S.outgoing()).select(F.lit(side).alias("side"), DATE, "trace_id", "amount")
        flagged, removed = senders.rejected(cand)
        parts.append(flagged.select("side", DATE, "amount", removed.alias("_removed")))
    rows = _union(parts)
    removed = F.col("_removed")
    return rows.groupBy("side", DATE).agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.count(F.when(removed, 1)).cast("long").alias("removed"),
        F.sum(F.when(removed, try_amount("amount").cast(AMOUNT_TOTAL))).cast(AMOUNT_TOTAL).alias("removed_amount"))


def reversal_lag_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reversals with no original on their date, by days back to the latest earlier original.

    Per flow, in-scope reversals and originals are first counted per (id, amount,
    date), a partial aggregate, so a hot id costs one row per date.  A reversal
    date's excess over that date's originals is matched with the latest earlier
    date holding an original of the same id and amount; `lag_days` is NULL
    when there is none.
    """
    rows = _keyed(flow_side_rows(tables, roles=("P", "R")))
    per_date = rows.groupBy(FLOW, "id", "amount", DATE).agg(
        F.count(F.when(F.col("role") == "primary", 1)).alias("_n"),
        F.count(F.when(F.col("role") == "reversal", 1)).alias("_r"))
    orphans = per_date.where(F.col("_r") > F.col("_n")).select(
        FLOW, "id", "amount", F.col(DATE).alias("_rev_date"), (F.col("_r") - F.col("_n")).alias("_orphans"))
    originals = per_date.where(F.col("_n") > 0).select(FLOW, "id", "amount", F.col(DATE).alias("_orig_date"))
    joined = orphans.join(originals, [FLOW, "id", "amount"], "left")
    earlier = F.when(F.col("_orig_date") < F.col("_rev_date"), F.col("_orig_date"))
    latest = joined.groupBy(FLOW, "id", "amount", "_rev_date", "_orphans").agg(F.max(earlier).alias("_latest"))
    lag = F.datediff("_rev_date", "_latest").cast("int")
    return latest.groupBy(FLOW, lag.alias("lag_days")).agg(F.sum("_orphans").cast("long").alias("reversals"))
