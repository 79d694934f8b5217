"""User-profile API responses flattened into user records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_kind, parse_json, with_parsed
from tidemark.functions.keys import uuid_from
from tidemark.sources.tables import once_per_payload

_S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


PROFILE = _struct(
    gender=_S,
    name=_struct(first=_S, last=_S),
    location=_struct(street=_struct(number=_S, name=_S), city=_S, state=_S, country=_S, postcode=_S),
    email=_S,
    login=_struct(username=_S),
    dob=_struct(date=_S),
    registered=_struct(date=_S),
    phone=_S,
    picture=_struct(medium=_S),
)
# Profiles are kept as text at first: only the first one is read, whatever the others are.
PROFILE_BODY = _struct(results=T.ArrayType(_S))

USER_RECORD_COLUMNS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
                       "username", "dob", "registered_date", "phone", "picture"]


def _parts(responses: DataFrame) -> DataFrame:
    body = F.col("body")
    rows = with_parsed(responses, parse_json(body, PROFILE_BODY).getField("results"), "_results")
    results = F.col("_results")
    kind = json_kind(body)
    reason = (F.when(F.coalesce(F.size(results), F.lit(-1)) > 0, F.lit(None).cast("string"))
              .when(kind.isNull(), F.lit("unparsable"))
              .when(results.isNull(), F.lit("error"))
              .otherwise(F.lit("empty")))
    rows = rows.select("payload_id", "seq", "fetched_at", reason.alias("reason"), F.get(results, 0).alias("_first"))
    return with_parsed(rows, parse_json(F.col("_first"), PROFILE), "u").drop("_first")


def profile_sweep(responses: DataFrame) -> DataFrame:
    """One user record per response whose results hold a profile; only the first profile counts.

    The id is a UUID derived from the payload id, so re-running the sweep gives
    the same ids.  A response landed twice yields one user, de-duplicated on
    the small flattened record rather than the response body.  The address is '<number> <street>, <city>, <state>, <country>'
    and is null when any part is missing.
    """
    u = F.col("u")
    loc = u.getField("location")
    street = loc.getField("street")
    address = F.concat(street.getField("number"), F.lit(" "), street.getField("name"), F.lit(", "),
                       loc.getField("city"), F.lit(", "), loc.getField("state"), F.lit(", "), loc.getField("country"))
    return once_per_payload(_parts(responses).where(F.col("reason").isNull()).select(
        "payload_id",
        uuid_from(F.col("payload_id")).alias("id"),
        u.getField("name").getField("first").alias("first_name"),
        u.getField("name").getField("last").alias("last_name"),
        u.getField("gender").alias("gender"),
        address.alias("address"),
        loc.getField("postcode").alias("post_code"),
        u.getField("email").alias("email"),
        u.getField("login").getField("username").alias("username"),
        u.getField("dob").getField("date").alias("dob"),
        u.getField("registered").getField("date").alias("registered_date"),
        u.getField("phone").alias("phone"),
        u.getField("picture").getField("medium").alias("picture")))


def profile_rejects(responses: DataFrame) -> DataFrame:
    return once_per_payload(_parts(responses).where(F.col("reason").isNotNull()).select("payload_id", "fetched_at", "reason"))
