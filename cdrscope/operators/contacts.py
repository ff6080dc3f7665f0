"""How a subscriber's contacts are labelled, as model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.sources.tables import KEY


def staff_contact_features(records: DataFrame, labels: DataFrame, key: str = KEY,
                           other: str = "hash_number_B") -> DataFrame:
    """Per subscriber: contacts, labelled_contacts, staff_contacts, contact_events, staff_events.

    A contact is another party of one of the subscriber's records, but for the
    subscriber itself. ``labels`` has one label per key, 1 for staff. Records
    are counted per pair first, so a busy subscriber or a popular contact is
    joined as pairs, not as records. Subscribers without contacts get zeros.
    """
    contact = F.when(F.col(other) != F.col(key), F.col(other)).alias("_contact")
    pairs = (records.where(F.col(key).isNotNull()).select(key, contact)
             .groupBy(key, "_contact").agg(F.count(F.lit(1)).alias("_events")))
    known = labels.select(F.col(KEY).alias("_contact"), F.col("label").alias("_label"))
    events = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("_events"))), F.lit(0).cast("long"))
    return pairs.join(known, "_contact", "left").groupBy(key).agg(
        F.count("_contact").alias("contacts"),
        F.count("_label").alias("labelled_contacts"),
        F.count_if(F.col("_label") == 1).alias("staff_contacts"),
        events(F.col("_contact").isNotNull()).alias("contact_events"),
        events(F.col("_label") == 1).alias("staff_events"),
    )
