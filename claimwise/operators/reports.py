"""The nineteen reports of the claims database and their corrected readings.

Each report keeps its classic definition, including where that definition
differs from what its title suggests (noted per report, with a sibling that
gives the intended answer); fixed values of the definitions are parameters
with the same defaults.  Every report aggregates before it joins, and joins
the small dimension tables (insurers, hospitals) last, so the shuffles carry
one row per key instead of one row per joined pair.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import (
    days_between,
    dealt,
    is_exactly,
    money,
    money_sum,
    part_count,
    rounded_ratio,
    truncated_mean,
)
from claimwise.operators.views import out_of_pocket, payments_by_claim, services_by_claim
from claimwise.schema import FINISHED, REJECTED
from claimwise.sources.tables import Tables


def _month_text(col: str) -> Column:
    """Two-digit month ('01'-'12') of a date; NULL for a NULL date."""
    return F.lpad(F.month(col).cast("string"), 2, "0")


def _rejected_statuses(t: Tables) -> DataFrame:
    return t.service_status.where(F.col("status") == F.lit(REJECTED))


def repeatedly_rejected_patients(t: Tables, more_than: int = 2) -> DataFrame:
    """Patients with more than ``more_than`` rejected claims.

    Every pairing of a rejected claims row with a patients row of the same id
    counts, so repeated rows count each time.

    Columns: patient_id, first_name, last_name, num_rejected.
    """
    rejected = (t.claims.where(F.col("overall_status") == F.lit(REJECTED))
                .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")))
    joined = t.patients.join(rejected, t.patients["id"] == rejected["patient_id"])
    return (joined.groupBy(t.patients["id"].alias("patient_id"), "first_name", "last_name")
            .agg(F.sum("n").alias("num_rejected"))
            .where(F.col("num_rejected") > more_than))


def top_out_of_pocket(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` largest balances of the out_of_pocket view, largest first.

    Ties go to the smaller patient_id; a NULL balance ranks last.

    Columns: patient_id, out_of_pocket.
    """
    return (out_of_pocket(t)
            .orderBy(F.col("out_of_pocket").desc_nulls_last(), F.col("patient_id").asc())
            .limit(n)
            .select("patient_id", "out_of_pocket"))


def top_insurer(t: Tables, n: int = 1) -> DataFrame:
    """The insurer name that paid the most, over claims joined to payments.

    Insurers sharing a name are merged.  Ties go to the smaller name in binary
    order; a NULL sum ranks last.

    Columns: insurer_company, total_covered.
    """
    pay = payments_by_claim(t)
    per_insurer = (t.claims.select("id", "insurer_id")
                   .join(pay, F.col("id") == pay["claim_id"])
                   .groupBy("insurer_id").agg(F.sum("paid").alias("paid")))
    named = t.insurers.join(per_insurer, t.insurers["id"] == per_insurer["insurer_id"])
    return (named.groupBy("insurer_company").agg(money_sum("paid").alias("total_covered"))
            .orderBy(F.col("total_covered").desc_nulls_last(), F.col("insurer_company").asc())
            .limit(n))


def monthly_revenue(t: Tables, corrected: bool = False) -> DataFrame:
    """Revenue by month of submission, computed from the out_of_pocket view.

    Each out_of_pocket row is paired with every claim of its patient and
    ``out_of_pocket + total_covered`` (the patient's all-time claimed amount)
    is added once per claim, so revenue is overstated; all years merge.
    ``monthly_revenue_corrected`` sums each claim's own total instead.

    Columns: total_revenue, the_month.

    ``corrected=True`` returns ``monthly_revenue_corrected`` instead.
    """
    if corrected:
        return monthly_revenue_corrected(t)
    per_month = (t.claims.where(F.col("patient_id").isNotNull())
                 .groupBy("patient_id", _month_text("submitted").alias("the_month"))
                 .agg(F.count(F.lit(1)).alias("claims_in_month")))
    oop = out_of_pocket(t).select(F.col("patient_id").alias("oop_patient"),
                                  (F.col("out_of_pocket") + F.col("total_covered")).alias("amount"))
    joined = per_month.join(oop, per_month["patient_id"] == oop["oop_patient"])
    return (joined.groupBy("the_month")
            .agg(money_sum(F.col("amount") * F.col("claims_in_month")).alias("total_revenue"))
            .select("total_revenue", "the_month"))


def monthly_revenue_corrected(t: Tables) -> DataFrame:
    """Claimed amounts by month of submission, each claim once with its total.

    Months of all years merge; summed over the months it equals the sum of all
    claim totals.

    Columns: total_revenue, the_month.
    """
    return (t.claims.groupBy(_month_text("submitted").alias("the_month"))
            .agg(money_sum("total").alias("total_revenue"))
            .select("total_revenue", "the_month"))


def claims_per_month(t: Tables) -> DataFrame:
    """Claims, answers, claimed and paid amounts per calendar year and month.

    Unlike the month-of-year reports, years are kept apart ('YYYY-MM').

    Columns: year_month, num_claims, num_answered, sum_total, total_paid.
    """
    pay = payments_by_claim(t)
    joined = t.claims.join(pay, t.claims["id"] == pay["claim_id"], "left")
    return (joined.groupBy(F.date_format("submitted", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("num_claims"),
                 F.count("responded").alias("num_answered"),
                 money_sum("total").alias("sum_total"),
                 money(F.coalesce(F.sum("paid"), F.lit(0))).alias("total_paid")))


def rejected_services(t: Tables) -> DataFrame:
    """Every rejected status record with its service and reason.

    Columns: service_id, service_type, reason.
    """
    services = t.medical_services.select(F.col("id").alias("service_id"), "service_type")
    statuses = _rejected_statuses(t).select("medical_service_id", "reason")
    return (services.join(statuses, services["service_id"] == statuses["medical_service_id"])
            .select("service_id", "service_type", "reason"))


def _rejections_per_claim(t: Tables) -> DataFrame:
    """Rejected status rows counted per (claim_id, service_type, reason)."""
    services = t.medical_services.select(F.col("id").alias("service_id"), "claim_id",
                                         "service_type")
    statuses = _rejected_statuses(t).select("medical_service_id", "reason")
    return (statuses.join(services, statuses["medical_service_id"] == services["service_id"])
            .groupBy("claim_id", "service_type", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def top_rejection_reasons(t: Tables, insurer: str | None = None, k: int = 3) -> DataFrame:
    """Per insurer name and service type, the most frequent rejection reasons.

    Counts rejected status rows per (insurer_company, service_type, reason),
    ranks reasons within (insurer_company, service_type) by count and keeps
    ranks up to ``k``, ties included; a NULL reason is a reason of its own.
    ``insurer`` keeps one insurer name; ``None`` keeps all.

    Columns: insurer_company, service_type, reason, num_rejected, rnk.
    """
    per_claim = _rejections_per_claim(t)
    claims = t.claims.select(F.col("id").alias("cid"), "insurer_id")
    insurers = t.insurers
    if insurer is not None:
        insurers = insurers.where(F.col("insurer_company") == F.lit(insurer))
    joined = (per_claim.join(claims, per_claim["claim_id"] == claims["cid"])
              .groupBy("insurer_id", "service_type", "reason").agg(F.sum("n").alias("n"))
              .join(insurers, F.col("insurer_id") == insurers["id"]))
    counted = (joined.groupBy("insurer_company", "service_type", "reason")
               .agg(F.sum("n").alias("num_rejected")))
    window = Window.partitionBy("insurer_company", "service_type").orderBy(
        F.col("num_rejected").desc())
    return (counted.withColumn("rnk", F.rank().over(window).cast("long"))
            .where(F.col("rnk") <= k)
            .orderBy(F.col("service_type").asc_nulls_last(), F.col("num_rejected").desc(),
                     F.col("insurer_company").asc(), F.col("reason").asc_nulls_last())
            .select("insurer_company", "service_type", "reason",
                    F.col("num_rejected").cast("long").alias("num_rejected"), "rnk"))


def most_rejected_service_types(t: Tables, k: int = 3, corrected: bool = False) -> DataFrame:
    """Service types by number of rejected status records, top ``k`` with ties.

    It ranks counts of rejections, not rates;
    ``service_type_rejection_rate`` ranks rates.

    Columns: service_type, total_rej, rnk.

    ``corrected=True`` returns ``service_type_rejection_rate`` instead.
    """
    if corrected:
        return service_type_rejection_rate(t, k)
    services = t.medical_services.select(F.col("id").alias("service_id"), "service_type")
    statuses = _rejected_statuses(t).select("medical_service_id")
    counted = (statuses.join(services, statuses["medical_service_id"] == services["service_id"])
               .groupBy("service_type").agg(F.count(F.lit(1)).alias("total_rej")))
    # One row per service type: the global window sorts only that aggregate.
    window = Window.orderBy(F.col("total_rej").desc())
    return (counted.withColumn("rnk", F.rank().over(window).cast("long"))
            .where(F.col("rnk") <= k)
            .orderBy(F.col("total_rej").desc(), F.col("service_type").asc_nulls_last()))


def service_type_rejection_rate(t: Tables, k: int = 3) -> DataFrame:
    """Service types by the share of their status records that are rejections.

    Columns: service_type, num_rejected, num_status, rejection_rate, rnk.
    """
    per_service = (t.service_status.where(F.col("medical_service_id").isNotNull())
                   .groupBy("medical_service_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(is_exactly("status", REJECTED).cast("long")).alias("r")))
    services = t.medical_services.select(F.col("id").alias("service_id"), "service_type")
    counted = (per_service.join(services, per_service["medical_service_id"] == services["service_id"])
               .groupBy("service_type")
               .agg(F.sum("r").alias("num_rejected"), F.sum("n").alias("num_status")))
    rate = F.try_divide(F.col("num_rejected").cast("double"), F.col("num_status").cast("double"))
    window = Window.orderBy(F.col("rejection_rate").desc())
    return (counted.withColumn("rejection_rate", rate)
            .withColumn("rnk", F.rank().over(window).cast("long"))
            .where(F.col("rnk") <= k)
            .orderBy(F.col("rejection_rate").desc(), F.col("service_type").asc_nulls_last())
            .select("service_type", "num_rejected", "num_status", "rejection_rate", "rnk"))


def _mean_of_means(group_mean: Column, keep: Column) -> Column:
    """Mean over kept groups of a per-group decimal mean, rounded to cents."""
    picked = F.when(keep & group_mean.isNotNull(), group_mean)
    total = F.sum(picked)
    count = F.count(picked)
    quotient = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(quotient, 2).cast("double")


def delay_by_coverage(t: Tables, corrected: bool = False) -> DataFrame:
    """Mean response days of claims whose services do / do not sum to the total.

    Groups are (claims.id, claims.total) paired with the claim's services; a
    group is partial when the rounded price sum differs from the total, full
    when it equals it.  Each group's delay is its mean response days; each
    group counts once.  Payments are not read ("covered" means priced here);
    ``delay_by_payment_coverage`` judges by payments.  Always one row.

    Columns: avg_partially, avg_totally.

    ``corrected=True`` returns ``delay_by_payment_coverage`` instead.
    """
    if corrected:
        return delay_by_payment_coverage(t)
    services = services_by_claim(t)
    claims = (t.claims.where(F.col("id").isNotNull())
              .withColumn("days", days_between("responded", "submitted"))
              .groupBy("id", "total")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.sum("days").alias("day_sum"),
                   F.count("days").alias("day_count")))
    paired = claims.join(services, claims["id"] == services["claim_id"])
    covered = F.round(F.col("service_sum") * F.col("copies"), 2)
    mean = F.try_divide(F.col("day_sum").cast("decimal(20,2)"),
                        F.col("day_count").cast("decimal(20,2)"))
    return paired.agg(
        _mean_of_means(mean, F.coalesce(covered != F.col("total"), F.lit(False))).alias("avg_partially"),
        _mean_of_means(mean, F.coalesce(covered == F.col("total"), F.lit(False))).alias("avg_totally"))


def delay_by_payment_coverage(t: Tables) -> DataFrame:
    """Mean response days of claims paid in part versus in full.

    Claims rows with a total, both dates and at least one payment; fully paid
    when their payments sum to the total.  Always one row.

    Columns: avg_partially, avg_totally.
    """
    pay = payments_by_claim(t)
    claims = t.claims.where(F.col("total").isNotNull() & F.col("submitted").isNotNull()
                            & F.col("responded").isNotNull())
    joined = (claims.join(pay, claims["id"] == pay["claim_id"])
              .withColumn("days", days_between("responded", "submitted"))
              .withColumn("full", F.coalesce(F.col("paid") == F.col("total"), F.lit(False))))

    def mean(cond: Column) -> Column:
        picked = F.when(cond, F.col("days"))
        return rounded_ratio(F.sum(picked), F.count(picked))

    return joined.agg(mean(~F.col("full")).alias("avg_partially"),
                      mean(F.col("full")).alias("avg_totally"))


def _answered_days(t: Tables, key: str) -> DataFrame:
    """Per ``key`` of answered claims: summed and counted response days."""
    return (t.claims.where(F.col("responded").isNotNull())
            .withColumn("days", days_between("responded", "submitted"))
            .groupBy(key)
            .agg(F.sum("days").alias("day_sum"), F.count("days").alias("day_count")))


def insurer_response_time(t: Tables) -> DataFrame:
    """Mean days from submission to response per insurer name, truncated.

    Insurers sharing a name merge.  The mean is truncated toward zero.

    Columns: insurer_company, avg_response_time.
    """
    per_insurer = _answered_days(t, "insurer_id")
    named = t.insurers.join(per_insurer, t.insurers["id"] == per_insurer["insurer_id"])
    return (named.groupBy("insurer_company")
            .agg(F.sum("day_sum").alias("s"), F.sum("day_count").alias("c"))
            .select("insurer_company",
                    truncated_mean(F.col("s"), F.col("c")).alias("avg_response_time")))


def frequent_claimants(t: Tables, more_than: int = 3) -> DataFrame:
    """Patient ids with more than ``more_than`` claims rows.

    No join with patients: NULL and unknown ids can appear.

    Columns: patient_id, num_claims.
    """
    return (t.claims.groupBy("patient_id").agg(F.count(F.lit(1)).alias("num_claims"))
            .where(F.col("num_claims") > more_than))


def claim_status_counts(t: Tables, year: int = 2024) -> DataFrame:
    """Claims per overall status among claims answered in ``year``.

    The year of the response counts, not of submission; the year test is a
    date range so Parquet statistics can skip row groups.

    Columns: overall_status, num_claims.
    """
    start, end = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    return (t.claims.where((F.col("responded") >= F.lit(start)) & (F.col("responded") < F.lit(end)))
            .groupBy("overall_status").agg(F.count(F.lit(1)).alias("num_claims")))


def finished_claims(t: Tables, corrected: bool = False) -> DataFrame:
    """Claims all of whose status records are finished, with their count.

    Every status record counts, not just the latest per service, so an old
    'pending' row keeps a claim out; ``finished_claims_latest`` looks at the
    latest record of each service.  Services without status rows are ignored.

    Columns: all_finished, claim_id.

    ``corrected=True`` returns ``finished_claims_latest`` instead.
    """
    if corrected:
        return finished_claims_latest(t)
    parts = max(part_count(t.service_status), part_count(t.medical_services))
    statuses = (t.service_status.where(F.col("medical_service_id").isNotNull())
                .select("medical_service_id", is_exactly("status", FINISHED).alias("done")))
    per_service = (dealt(statuses, "medical_service_id", parts).groupBy("medical_service_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.bool_and("done").alias("done")))
    services = dealt(t.medical_services.select(F.col("id").alias("service_id"), "claim_id"), "service_id", parts)
    joined = per_service.join(services, per_service["medical_service_id"] == services["service_id"])
    return (joined.groupBy("claim_id")
            .agg(F.sum("n").alias("all_finished"), F.bool_and("done").alias("done"))
            .where("done")
            .select(F.col("all_finished").cast("long").alias("all_finished"), "claim_id"))


def current_service_status(t: Tables) -> DataFrame:
    """The latest status record (highest id) of every service.

    Columns: medical_service_id, status_id, status, reason, num_rows.
    """
    rows = t.service_status.where(F.col("medical_service_id").isNotNull() & F.col("id").isNotNull())
    # Copies have the same id; a service with very many rows is spread.
    distinct = dealt(rows, "id", part_count(t.service_status)).distinct()
    return (distinct.groupBy("medical_service_id")
            .agg(F.max(F.struct("id", "status", "reason")).alias("latest"), F.count(F.lit(1)).alias("num_rows"))
            .select("medical_service_id",
                    F.col("latest.id").alias("status_id"),
                    F.col("latest.status").alias("status"),
                    F.col("latest.reason").alias("reason"),
                    "num_rows"))


def finished_claims_latest(t: Tables) -> DataFrame:
    """Claims whose services' latest status records are all finished.

    Columns: claim_id, num_services.
    """
    latest = (t.service_status.where(F.col("medical_service_id").isNotNull()
                                     & F.col("id").isNotNull())
              .groupBy("medical_service_id")
              .agg(F.max_by("status", "id").alias("status")))
    services = (t.medical_services.where(F.col("claim_id").isNotNull())
                .select(F.col("id").alias("service_id"), "claim_id").distinct())
    joined = latest.join(services, latest["medical_service_id"] == services["service_id"])
    return (joined.groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("num_services"),
                 F.bool_and(is_exactly("status", FINISHED)).alias("done"))
            .where("done")
            .select("claim_id", "num_services"))


def patient_demographics(t: Tables) -> DataFrame:
    """Patients counted per country and gender, labelled females or males.

    ``num_patients`` counts rows with a gender, as COUNT(gender) does; any
    gender other than exactly 'F' is labelled 'males'.

    Columns: num_patients, by_gender, country.
    """
    label = F.when(is_exactly("gender", "F"), "females").otherwise("males")
    return (t.patients.groupBy("country", "gender")
            .agg(F.count("gender").alias("num_patients"))
            .select("num_patients", label.alias("by_gender"), "country"))


def _top_groups(df: DataFrame, n: int) -> DataFrame:
    return (df.orderBy(F.col("num_patient").desc(), F.col("country").asc_nulls_first(),
                       F.col("gender").asc_nulls_first())
            .limit(n)
            .select("num_patient", "gender", "country"))


def top_demographic(t: Tables, n: int = 1, corrected: bool = False) -> DataFrame:
    """The gender and country pair with the most claims.

    Patient ids are counted after joining claims, so the count is of claims; ``top_demographic_patients`` counts distinct patients.

    Columns: num_patient, gender, country.

    ``corrected=True`` returns ``top_demographic_patients`` instead.
    """
    if corrected:
        return top_demographic_patients(t, n)
    per_patient = t.claims.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    joined = t.patients.join(per_patient, t.patients["id"] == per_patient["patient_id"])
    counted = (joined.groupBy("country", "gender")
               .agg(F.sum("n").cast("long").alias("num_patient")))
    return _top_groups(counted, n)


def top_demographic_patients(t: Tables, n: int = 1) -> DataFrame:
    """The gender and country pair with the most distinct claimants.

    Columns: num_patient, gender, country.
    """
    claimants = t.claims.select("patient_id").distinct()
    with_claims = t.patients.join(claimants, t.patients["id"] == claimants["patient_id"],
                                  "left_semi")
    counted = (with_claims.groupBy("country", "gender")
               .agg(F.count_distinct("id").alias("num_patient")))
    return _top_groups(counted, n)


def hospital_claim_volume(t: Tables) -> DataFrame:
    """Claims per hospital name, largest first; hospitals without claims show 0.

    Columns: hospital_name, num_claims.
    """
    per_hospital = (t.claims.where(F.col("hospital_id").isNotNull())
                    .groupBy("hospital_id").agg(F.count(F.lit(1)).alias("n")))
    joined = t.hospitals.join(per_hospital, t.hospitals["id"] == per_hospital["hospital_id"], "left")
    return (joined.groupBy("hospital_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_claims"))
            .orderBy(F.col("num_claims").desc(), F.col("hospital_name").asc()))


def premium_loss_ratio(t: Tables, month: int = 9) -> DataFrame:
    """Monthly premiums exceeded by the patient's claims of one month.

    ``sum_claims`` adds the totals of the patient's claims submitted in
    ``month`` of any year (years merge); each premiums row with frequency
    'monthly' and an amount below it is kept with ``sum_claims / amount``.
    A zero amount gives a NULL ratio.

    Columns: patient_id, amount, frequency, sum_claims, loss_ratio.
    """
    sums = (t.claims.where((F.month("submitted") == month) & F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(money_sum("total").alias("sum_claims")))
    premiums = (t.premiums.where(F.col("frequency") == F.lit("monthly"))
                .select(F.col("patient_id").alias("premium_patient"), "amount", "frequency"))
    joined = premiums.join(sums, premiums["premium_patient"] == sums["patient_id"])
    return (joined.where(F.col("sum_claims") > F.col("amount"))
            .select("patient_id", "amount", "frequency", "sum_claims",
                    rounded_ratio(F.col("sum_claims"), F.col("amount")).alias("loss_ratio")))


def insurer_month_trend(t: Tables, before: int = 8, after: int = 9, corrected: bool = False) -> DataFrame:
    """Per insurer, total response days of claims submitted in two months.

    It compares the summed response days of the two months (all years merge),
    not rejection rates;
    ``insurer_rejection_trend`` compares rejection rates.  A month without
    claims counts 0 when the other month has some.

    Columns: insurer_id, before_days, after_days, status.

    ``corrected=True`` returns ``insurer_rejection_trend`` instead.
    """
    if corrected:
        return insurer_rejection_trend(t, before, after)
    monthly = (t.claims.where(F.month("submitted").isin(before, after))
               .groupBy("insurer_id", F.month("submitted").alias("m"))
               .agg(F.sum(days_between("responded", "submitted")).alias("days")))

    def pick(m: int) -> Column:
        return F.sum(F.when(F.col("m") == m, F.col("days")).otherwise(F.lit(0))).cast("long")

    trend = monthly.groupBy("insurer_id").agg(pick(before).alias("before_days"),
                                              pick(after).alias("after_days"))
    status = F.when(F.col("after_days") < F.col("before_days"), "Improved").otherwise("Not Improved")
    return trend.select("insurer_id", "before_days", "after_days", status.alias("status"))


def insurer_rejection_trend(t: Tables, before: int = 8, after: int = 9) -> DataFrame:
    """Per insurer, the share of rejected claims in two submission months.

    Columns: insurer_id, before_rate, after_rate, status.
    """
    month = F.month("submitted")
    rejected = is_exactly("overall_status", REJECTED)
    counts = (t.claims.where(month.isin(before, after))
              .groupBy("insurer_id")
              .agg(F.count_if(month == before).alias("nb"),
                   F.count_if((month == before) & rejected).alias("rb"),
                   F.count_if(month == after).alias("na"),
                   F.count_if((month == after) & rejected).alias("ra")))

    def rate(r: str, n: str) -> Column:
        return F.try_divide(F.col(r).cast("double"), F.col(n).cast("double"))

    # Products of counts of a large table pass the range of BIGINT.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    improved = ((F.col("nb") > 0) & (F.col("na") > 0)
                & (wide("ra") * wide("nb") < wide("rb") * wide("na")))
    return counts.select("insurer_id", rate("rb", "nb").alias("before_rate"),
                         rate("ra", "na").alias("after_rate"),
                         F.when(improved, "Improved").otherwise("Not Improved").alias("status"))


def costliest_services(t: Tables) -> DataFrame:
    """All service types ranked by mean price, rounded to cents before ranking.

    Columns: service_type, avg_price, rnk.
    """
    means = (t.medical_services.groupBy("service_type")
             .agg(F.sum("price").alias("s"), F.count("price").alias("c"))
             .select("service_type", rounded_ratio(F.col("s"), F.col("c")).alias("avg_price")))
    # One row per service type: the global window sorts only that aggregate.
    window = Window.orderBy(F.col("avg_price").desc_nulls_last())
    return (means.withColumn("rnk", F.rank().over(window).cast("long"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("service_type").asc_nulls_last()))


def fastest_slowest_hospitals(t: Tables) -> DataFrame:
    """Hospitals whose mean response time is the lowest or the highest.

    Hospitals sharing a name merge; the mean is unrounded and ties stay.  The
    lowest and highest means are scalar subqueries over the per-name means.

    Columns: hospital_name, avg_days.
    """
    per_hospital = _answered_days(t, "hospital_id")
    named = t.hospitals.join(per_hospital, t.hospitals["id"] == per_hospital["hospital_id"])
    means = (named.groupBy("hospital_name")
             .agg((F.sum("day_sum").cast("double") / F.sum("day_count").cast("double"))
                  .alias("avg_days"))
             .where(F.col("avg_days").isNotNull()))
    lowest = means.select(F.min("avg_days")).scalar()
    highest = means.select(F.max("avg_days")).scalar()
    return (means.where((F.col("avg_days") == lowest) | (F.col("avg_days") == highest))
            .select("hospital_name", "avg_days"))


REPORTS = {
    "repeatedly_rejected_patients": repeatedly_rejected_patients,
    "top_out_of_pocket": top_out_of_pocket,
    "top_insurer": top_insurer,
    "monthly_revenue": monthly_revenue,
    "rejected_services": rejected_services,
    "top_rejection_reasons": top_rejection_reasons,
    "most_rejected_service_types": most_rejected_service_types,
    "delay_by_coverage": delay_by_coverage,
    "insurer_response_time": insurer_response_time,
    "frequent_claimants": frequent_claimants,
    "claim_status_counts": claim_status_counts,
    "finished_claims": finished_claims,
    "patient_demographics": patient_demographics,
    "top_demographic": top_demographic,
    "hospital_claim_volume": hospital_claim_volume,
    "premium_loss_ratio": premium_loss_ratio,
    "insurer_month_trend": insurer_month_trend,
    "costliest_services": costliest_services,
    "fastest_slowest_hospitals": fastest_slowest_hospitals,
}
