"""The visit table that analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import PAYLOAD_FIELDS
from ..functions.text import trimmed
from .catalogue import clean_catalogue


def visit_mart(visits_with_id: DataFrame, visitors: DataFrame, video: DataFrame, device: DataFrame, locations: DataFrame) -> DataFrame:
    """Each complete visit once, with what is known about its viewer, video, device
    and place.

    Visits sent again count once (``id_visit``). Each of the four tables holds an id
    once; an id that a table lacks leaves that table's columns NULL. Names, contact
    data and full birth dates are left out.
    """
    visits = (
        visits_with_id.where("id_visit IS NOT NULL")
        .dropDuplicates(["id_visit"])
        .select("id_visit", F.to_date("visit_date").alias("day"), *PAYLOAD_FIELDS)
    )
    viewers = visitors.select(
        "id_user",
        F.upper(trimmed(F.col("gender"))).alias("gender"),
        F.year("birth_date").alias("birth_year"),
        F.col("id_country").alias("home_country"),
    )
    catalogue = clean_catalogue(video).select("id_video", "title", "category", "id_language", F.col("id_user").alias("uploader"))
    places = locations.select("id_location", "city", F.col("id_country").alias("visit_country"))
    known = visits.join(viewers, "id_user", "left").join(catalogue, "id_video", "left")
    known = known.join(device.select("id_device", "device_type", "os_family"), "id_device", "left").join(places, "id_location", "left")
    return known.select(
        "id_visit", "day", "visit_date", "id_user", "id_video", "id_device", "id_location",
        "gender", "birth_year", "home_country", "title", "category", "id_language", "uploader",
        "device_type", "os_family", "city", "visit_country",
    )
