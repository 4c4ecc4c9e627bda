"""Resolve "not modified" revisit records in a web archive to their original content.

A crawler that receives a 304 stores a revisit record without a body. The content comes from the
latest earlier full response for the same URL, provided that their validators match, and the 304's
headers update the stored ones (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskgrove.llm.frames import let, stored
from riskgrove.llm.ranges import partition_by_range, with_running_max
from riskgrove.llm.urls import canonical_url
from riskgrove.llm.warc import HEADERS_SCHEMA

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: those that describe the stored body, followed by the
# hop-by-hop headers.
NON_UPDATABLE_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `parse_warc`.

    A revisit qualifies if it has the not-modified profile, or no profile and status 304. It is
    matched to the latest full response (status 200, neither truncated nor corrupt) captured
    strictly earlier for the same canonical URL. The result has the revisit's `record_id`, `url`,
    `canonical_url` and `captured_at`, the match's `response_id` and `response_captured_at`, the
    `validator` that was compared, and the `outcome`:

    - `resolved`: the validators match. Only these rows have a `status`, the merged `headers` and
      the response's `body`;
    - `changed`: the validators differ, so the archive lacks the version that the server confirmed;
    - `unverified`: the two records have no validator in common;
    - `no_response`: there is no earlier full response, or the revisit has no valid URL or date.

    The first validator present in both records is used: ETag, payload digest, then Last-Modified.
    Timestamp ties between responses are broken by highest record id, then by content hash.
    Duplicate responses are deduplicated, while duplicate revisits are preserved. Null headers are
    treated as empty, other columns are ignored, and empty input produces no rows.

    The as-of join runs on metadata only, range-partitioned by URL and time, and bodies are shuffled
    once. A body needed by several ranges is replicated to each using a salted join key, so a hot
    URL is spread over many tasks.
    """
    record_type = col("record_type")
    status = col("status")
    is_not_modified = coalesce(
        col("profile").endswith(NOT_MODIFIED_PROFILE), status == 304
    )
    is_revisit = (record_type == "revisit") & is_not_modified
    is_full_response = (
        (record_type == "response")
        & (status == 200)
        & isnull("truncated")
        & isnull("error")
    )
    headers = coalesce("headers", array().cast(HEADERS_SCHEMA)).alias("headers")
    revisit = struct("record_id", "url", headers, "payload_digest")
    response_key = struct(
        col("captured_at").alias("response_captured_at"),
        col("record_id").alias("response_id"),
        xxhash64("record_id", "url", "headers", "payload_digest", "body").alias(
            "content"
        ),
    )

    events = stored(
        records.filter(is_revisit | is_full_response).select(
            canonical_url(col("url")).alias("canonical_url"),
            "captured_at",
            (record_type == "response").alias("is_response"),
            monotonically_increasing_id().alias("serial"),
            when(is_full_response & isnotnull("captured_at"), response_key).alias(
                "response"
            ),
            when(is_revisit, revisit).alias("new"),
        )
    )

    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    order = ["captured_at", "is_response", "serial"]
    eligible_events = events.filter(~col("is_response") | isnotnull("canonical_url"))
    matches = stored(
        with_running_max(
            partition_by_range(eligible_events, "canonical_url", order),
            "canonical_url",
            order,
            "response",
        )
        .filter(~col("is_response"))
        .select("canonical_url", "captured_at", "new", "latest.*", "range")
    )

    # Safe to broadcast: at most one response spans each range boundary, so this averages fewer than
    # two rows per range.
    join_keys = ["response_captured_at", "content"]
    salt_lookup = broadcast(
        stored(
            matches.filter(isnotnull("content"))
            .groupBy(join_keys)
            .agg(collect_set("range").alias("ranges"))
            .filter(size("ranges") > 1)
            .select(*join_keys, explode("ranges").alias("salt"))
        )
    )
    response = struct(headers, "payload_digest", "body").alias("old")
    responses = (
        records.filter(is_full_response)
        .select(*(response_key[name].alias(name) for name in join_keys), response)
        .join(salt_lookup, join_keys, "left")
        .fillna({"salt": -1})
        .dropDuplicates([*join_keys, "salt"])
    )
    salted_matches = matches.join(
        salt_lookup.withColumn("range", col("salt")), [*join_keys, "range"], "left"
    )
    salt = when(isnull("content"), col("range")).otherwise(coalesce("salt", lit(-1)))
    return _classify_revisits(
        salted_matches.withColumn("salt", salt).join(
            responses, [*join_keys, "salt"], "left"
        )
    )


def _classify_revisits(joined_df: DataFrame) -> DataFrame:
    response = col("old")
    revisit = col("new")
    check = col("check")
    outcome = (
        when(isnull("content"), "no_response")
        .when(isnull(check), "unverified")
        .when(check["agrees"], "resolved")
        .otherwise("changed")
    )
    return joined_df.withColumn("check", _compare_validators(response, revisit)).select(
        "new.record_id",
        "new.url",
        "canonical_url",
        "captured_at",
        outcome.alias("outcome"),
        check["name"].alias("validator"),
        "response_id",
        "response_captured_at",
        when(check["agrees"], 200).alias("status"),
        when(
            check["agrees"], _merge_headers(response["headers"], revisit["headers"])
        ).alias("headers"),
        when(check["agrees"], response["body"]).alias("body"),
    )


def _compare_validators(response: Column, revisit: Column) -> Column:
    """Return `struct<name, agrees>` for the first validator in both records, or null if none."""

    def get_header(record: Column, name: str) -> Column:
        return get(F.filter(record["headers"], lambda h: lower(h["name"]) == name), 0)[
            "value"
        ]

    # A weak ETag on the 304 also matches a stored strong ETag of the same value, but not vice versa.
    stored_etag = get_header(response, "etag")
    checks = {
        "etag": get_header(revisit, "etag").isin(
            stored_etag, concat(lit("W/"), stored_etag)
        ),
        "payload-digest": lower(response["payload_digest"])
        == lower(revisit["payload_digest"]),
        "last-modified": get_header(response, "last-modified")
        == get_header(revisit, "last-modified"),
    }
    results = [
        struct(lit(n).alias("name"), c.alias("agrees")) for n, c in checks.items()
    ]
    return get(F.filter(array(*results), lambda result: isnotnull(result["agrees"])), 0)


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers the 304 does not update, then its updates, preserving order."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~array_contains(excluded, lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates, lambda h: lower(h["name"]))
            ),
            updates,
        )

    connection_values = F.filter(
        revisit_headers, lambda h: lower(h["name"]) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    return let(
        drop_headers(
            revisit_headers, concat(lit(list(NON_UPDATABLE_HEADERS)), hop_by_hop_names)
        ),
        apply_updates,
    )
