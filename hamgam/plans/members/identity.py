"""Identity resolution for duplicate members that the nightly duplicate marking misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    levenshtein,
    posexplode,
    struct,
)

from hamgam.functions.jalali import parse_jalali
from hamgam.functions.text import comparable_name, null_if_empty, is_non_empty
from hamgam.operators.components import connected_components
from hamgam.operators.duplicates import (
    IDENTIFIERS,
    aggregate_buyer_activity,
    with_last_activity,
)
from hamgam.operators.joins import join_dimension
from hamgam.operators.scoring import assign_split, signal_flags, train_and_score
from hamgam.operators.similar_names import MAX_EDITS, find_similar_pairs
from hamgam.operators.versions import get_latest_records
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store

# A mobile number or national code shared by more people than this is a placeholder, not an identifier.
MAX_PERSONS_PER_VALUE = 20
# Person ids are random, so matching on the first digit holds out a quarter of the pairs for testing.
HOLDOUT_ID_PATTERN = "^[0-3]"


def find_shared_values(df: DataFrame, value: list[str], max_holders: int) -> DataFrame:
    """Return the rows whose `value` columns are shared by 2 to `max_holders` people, adding `first_holder`.

    `df` must have one row per person and value. Placeholders are filtered out by count before any pairing.
    """
    shared_values = (
        df.groupBy(*value)
        .agg(count("*").alias("holders"), F.min("person_vid").alias("first_holder"))
        .filter(col("holders").between(2, max_holders))
        .drop("holders")
    )
    return join_dimension(df, shared_values, value, "inner")


def member_identity_clusters(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_holders: int = MAX_PERSONS_PER_VALUE,
) -> DataFrame:
    """Group the persons that any chain of shared mobiles or national codes ties together.

    One row per person, with the cluster's smallest id, its size, and whether this person is
    its survivor: the one with the latest invoice, or else the newest row.
    """
    store = Store(spark, data_dir, state_dir)
    members = store.table("memberships").filter(col("person_vid").isNotNull())
    identifiers = posexplode(array(*IDENTIFIERS)).alias("kind", "value")
    person_identifiers = (
        members.select("person_vid", identifiers)
        .filter(is_non_empty("value"))
        .distinct()
    )
    # Linking each person to `first_holder` yields the same connected components as linking all pairs.
    edges = find_shared_values(
        person_identifiers, ["kind", "value"], max_holders
    ).select("person_vid", "first_holder")
    components = connected_components(edges).withColumnRenamed("node", "person_vid")

    activity = aggregate_buyer_activity(
        store.table("invoice_headers"), store.table("service_invoices")
    )
    people = materialize(
        with_last_activity(members, activity)
        .groupBy("person_vid")
        .agg(F.max("last_activity").alias("last_activity"), F.max("idd").alias("idd"))
        .join(components, "person_vid", "left")
        .withColumn("component", coalesce("component", "person_vid"))
    )
    clusters = people.groupBy("component").agg(
        F.min("person_vid").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.max(struct("last_activity", "idd"))["idd"].alias("survivor_idd"),
    )
    return join_dimension(people, clusters, "component").select(
        "person_vid",
        "cluster_id",
        "cluster_size",
        (col("idd") == col("survivor_idd")).alias("is_survivor"),
    )


def near_duplicate_members(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return all pairs of people with the same birth date and full names within an edit distance of two."""
    members = Store(spark, data_dir, state_dir).table("memberships")
    people = (
        get_latest_records(
            members.select("person_vid", "idd", "first_name", "last_name", "birthday"),
            "person_vid",
        )
        .filter(is_non_empty("first_name") & is_non_empty("last_name"))
        .select(
            col("person_vid").alias("id"),
            parse_jalali("birthday").alias("block"),
            comparable_name(concat("first_name", "last_name")).alias("name"),
        )
    )
    return find_similar_pairs(materialize(people).dropna()).toDF(
        "person_a", "person_b", "distance"
    )


def member_match_model(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_holders: int = MAX_PERSONS_PER_VALUE,
) -> DataFrame:
    """Predict the probability that each pair sharing a mobile number is the same person rather than relatives.

    Pairs where both have a national code are labeled by whether the codes match. Features come from
    names, birthday, gender and address only. The model is saved under `models/member_match`.
    """
    store = Store(spark, data_dir, state_dir)
    columns = [
        "mobile",
        "national_code",
        "first_name",
        "last_name",
        "birthday",
        "gender",
        "address",
    ]
    people = get_latest_records(
        store.table("memberships").select("person_vid", "idd", *columns), "person_vid"
    )
    person = struct(
        "person_vid",
        "gender",
        null_if_empty("national_code").alias("national_code"),
        parse_jalali("birthday").alias("born"),
        *(
            null_if_empty(comparable_name(field)).alias(field)
            for field in ("first_name", "last_name", "address")
        ),
    )
    shared_mobile_rows = find_shared_values(
        people.filter(is_non_empty("mobile")), ["mobile"], max_holders
    )
    candidates = materialize(
        shared_mobile_rows.select("mobile", person.alias("person"))
    )
    a, b = col("a"), col("b")
    pairs = (
        candidates.toDF("mobile", "a")
        .join(candidates.toDF("mobile", "b"), "mobile")
        .filter(a.person_vid < b.person_vid)
    )

    label = (a.national_code == b.national_code).cast("int")
    examples = pairs.select(
        a.person_vid.alias("person_a"),
        b.person_vid.alias("person_b"),
        label.alias("label"),
        assign_split(label, a.person_vid.rlike(HOLDOUT_ID_PATTERN)).alias("data_split"),
        signal_flags(_build_similarity_features(a, b)).alias("signals"),
    )
    return train_and_score(
        examples, store.dataset("models/member_match"), "score"
    ).drop("signals")


def _build_similarity_features(a: Column, b: Column) -> list[Column]:
    """Build separate match and mismatch features, so that a missing value counts as neither."""
    features = []
    for field in ("first_name", "last_name", "address"):
        edit_distance = levenshtein(a[field], b[field], MAX_EDITS)
        features += [edit_distance == 0, edit_distance > 0, edit_distance < 0]
    for exact_field in ("born", "gender"):
        features += [a[exact_field] == b[exact_field], a[exact_field] != b[exact_field]]
    return features
