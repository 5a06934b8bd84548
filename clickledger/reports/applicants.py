"""Job application and applicant reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    unix_micros,
    zeroifnull,
)

from clickledger.functions.contacts import (
    normalize_email,
    parse_member_ids,
    normalize_phone,
)
from clickledger.functions.funnel import CLICK, click_spend
from clickledger.functions.numbers import sum_columns, nan_to_null, fill_nulls_with_zero
from clickledger.operators.components import connected_components
from clickledger.operators.dimensions import get_job_owners
from clickledger.operators.events import PLACEMENT_KEY, funnel_events
from clickledger.operators.joins import join_salted, join_aggregate
from clickledger.operators.overlaps import most_similar, neighbour_counts
from clickledger.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_range_slices,
    with_running_aggregates,
)
from clickledger.sources.location import read_table, read_tables
from clickledger.workspace import materialize

# Maps each application stage to its flag column.
STAGES = {
    "reviewed": "is_review",
    "matched": "is_match",
    "contacted": "is_contacted",
    "rejected": "is_rejected",
}


def compute_stage_totals(
    applications: DataFrame, jobs: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Aggregate application stage counts and click spend by company and publisher.

    Unknown companies and publishers are reported with ID 0.
    """
    score = nan_to_null("score")
    application_totals = (
        applications.fillna(0, subset=list(PLACEMENT_KEY))
        .groupBy(*PLACEMENT_KEY)
        .agg(
            count("*").alias("applications"),
            *[count_if(col(flag) == 1).alias(stage) for stage, flag in STAGES.items()],
            F.sum(score).alias("score_sum"),
            count(score).alias("scores"),
        )
    )
    placement_spend = (
        funnel_events(tracking, CLICK).groupBy(*PLACEMENT_KEY).agg(click_spend())
    )
    count_cols = ["applications", *STAGES]
    return (
        application_totals.unionByName(placement_spend, allowMissingColumns=True)
        .join(get_job_owners(jobs), "job_id", "left")
        .groupBy(zeroifnull("company_id").alias("company_id"), "publisher_id")
        .agg(*sum_columns(*count_cols, "score_sum", "scores", "spend"))
        .withColumns(fill_nulls_with_zero(*count_cols, "spend"))
        .select(
            "company_id",
            "publisher_id",
            *count_cols,
            try_divide("score_sum", "scores").alias("mean_score"),
            "spend",
            try_divide("spend", "matched").alias("cost_per_match"),
        )
    )


def find_repeat_applications(applications: DataFrame) -> DataFrame:
    """Return every application after the first for each job and email address.

    An agency address can heavily skew the data, so running aggregates use equal-sized range
    slices instead of one window partition per address.
    """
    valid_applications = applications.select(
        "job_id",
        normalize_email("email").alias("address"),
        "created_date",
        "id",
        "publisher_id",
    ).dropna(subset=["job_id", "address", "created_date"])
    attempts = with_running_aggregates(
        with_range_slices(
            valid_applications, "job_id", "address", "created_date", "id"
        ),
        {
            "earlier": running_sum(lit(1)),
            "first": running_min(struct("created_date", "id", "publisher_id")),
            "previous_date": running_max(col("created_date")),
        },
        keys=["job_id", "address"],
        order=["created_date", "id"],
        slice_by=col("slice"),
        include_current=False,
    )
    elapsed_micros = unix_micros("created_date") - unix_micros("previous_date")
    publisher_changed = col("publisher_id") != col("first.publisher_id")
    return attempts.filter("earlier > 0").select(
        col("id").alias("application_id"),
        "job_id",
        col("first.id").alias("first_application_id"),
        (col("earlier") + 1).alias("attempt"),
        call_function("div", elapsed_micros, lit(1_000_000)).alias(
            "seconds_since_previous"
        ),
        publisher_changed.eqNullSafe(True).alias("other_publisher"),
    )


def find_competing_jobs(applications: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` related jobs for each job, ranked by registered applicant overlap."""
    job_applicants = (
        applications.select("job_id", "user_id")
        .dropna()
        .distinct()
        .toDF("member", "group")
    )
    jobs_per_user = job_applicants.groupBy("group").agg(count("*").alias("size"))
    memberships = materialize(join_aggregate(job_applicants, jobs_per_user, "group"))
    return most_similar(memberships, k).toDF(
        "job_id", "related_rank", "related_job_id", "shared_applicants", "similarity"
    )


def resolve_identities(applications: DataFrame) -> DataFrame:
    """Group applications linked by user ID, email or phone, directly or transitively.

    Each application is linked to the minimum application ID with the same identifier, which needs
    only one edge per application and identifier. The identity ID is the minimum application ID in
    the connected component.
    """
    identifiers = array(
        col("user_id").cast("string"),
        normalize_email("email"),
        normalize_phone("phone_number"),
    )
    identifier_rows = applications.select(
        "id", posexplode(identifiers).alias("kind", "value")
    ).dropna()
    shared_identifiers = (
        identifier_rows.groupBy("kind", "value")
        .agg(F.min("id").alias("a"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_aggregate(
        identifier_rows, shared_identifiers, ["kind", "value"]
    ).select("a", col("id").alias("b"))
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("identity_id"), count("*").alias("identity_size")
    )
    identities = join_salted(
        components, component_stats, "component"
    ).withColumnRenamed("node", "id")
    return applications.join(identities, "id", "left").select(
        col("id").alias("application_id"),
        coalesce("identity_id", "id").alias("identity_id"),
        coalesce("identity_size", lit(1)).alias("identity_size"),
    )


def summarize_chat_activity(chats: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each member's latest chat time and chat, distinct contact and application counts."""
    memberships = materialize(
        chats.withColumn("members", parse_member_ids("name"))
        .withColumn("size", size("members"))
        .select(
            col("id").alias("group"),
            "created_date",
            "size",
            explode("members").alias("member"),
        )
    )
    application_counts = applications.groupBy(col("user_id").alias("member")).count()
    return (
        memberships.groupBy("member")
        .agg(count("*").alias("chats"), F.max("created_date").alias("last_chat"))
        .join(neighbour_counts(memberships), "member", "left")
        .join(application_counts, "member", "left")
        .select(
            col("member").alias("user_id"),
            "chats",
            zeroifnull("neighbours").alias("contacts"),
            "last_chat",
            zeroifnull("count").alias("applications"),
        )
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report application counts by screening stage and the cost per match."""
    return compute_stage_totals(
        *read_tables(spark, data_dir, "job_application", "job", "tracking")
    )


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat applications, which inflate conversions and may be paid to two publishers."""
    return find_repeat_applications(read_table(spark, data_dir, "job_application"))


def related_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five related jobs for each job by applicant overlap."""
    return find_competing_jobs(read_table(spark, data_dir, "job_application"))


def resolve_applicant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each application to an identity so that applicants can be deduplicated."""
    return resolve_identities(read_table(spark, data_dir, "job_application"))


def conversation_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chat, contact and application counts per user."""
    return summarize_chat_activity(
        *read_tables(spark, data_dir, "chat_conversation", "job_application")
    )
