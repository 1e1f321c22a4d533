"""Licence roster pages -> users, licences and a per-snapshot summary.

A snapshot (enterprise, snapshot date) is published only when it is
complete: pages numbered 1..n without gaps, every page answered 200 with a
``users`` array, and the last page holding fewer than a full page of users.
Personal e-mail addresses and SAML identities are never projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.latest import latest_per_key

PAGE_SIZE = 100
SNAPSHOT_KEYS = ("enterprise_slug", "snapshot_date")

_PAGE_SCHEMA = "users array<string>, total_seats_consumed string, total_seats_purchased string"
_USER_SCHEMA = (
    "github_com_login string, github_com_name string, github_com_profile string, github_com_user boolean, "
    "enterprise_server_user boolean, github_com_two_factor_auth boolean, enterprise_server_user_ids array<string>, "
    "github_com_member_roles array<string>, github_com_enterprise_roles array<string>, "
    "github_com_orgs_with_pending_invites array<string>, license_type string, total_user_accounts string, "
    "visual_studio_subscription_user boolean, visual_studio_license_status string"
)

USER_COLUMNS = (
    "snapshot_date", "collected_at", "enterprise_slug", "github_login", "github_name", "github_profile",
    "has_github_com_user", "has_enterprise_server_user", "enterprise_server_user_ids", "member_roles",
    "enterprise_roles", "organizations_with_pending_invites", "two_factor_authentication_enabled",
)
LICENSE_COLUMNS = (
    "snapshot_date", "collected_at", "enterprise_slug", "github_login", "license_type", "total_user_accounts",
    "has_github_com_user", "has_enterprise_server_user", "has_visual_studio_subscription", "visual_studio_license_status",
)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per (snapshot, page number): its latest fetch, with the page body parsed."""
    latest = latest_per_key(
        pages, ["enterprise_slug", "snapshot_date", "page_number"], ["collected_at", "page_key"],
        ["collected_at", "http_status", "body"],
    )
    parsed = latest.select("*", F.from_json("body", _PAGE_SCHEMA).alias("_b"))
    return parsed.select(
        "enterprise_slug", F.try_to_date("snapshot_date").alias("snapshot_date"), "page_number", "collected_at",
        "http_status", F.col("_b.users").alias("users"),
        F.col("_b.total_seats_consumed").try_cast("int").alias("seats_consumed"),
        F.col("_b.total_seats_purchased").try_cast("int").alias("seats_purchased"),
    )


def snapshot_summary(pages: DataFrame) -> DataFrame:
    """Every snapshot with its totals and whether it is complete."""
    p = parsed_pages(pages)
    page_ok = (F.col("http_status") == 200) & F.col("users").isNotNull()
    grouped = p.groupBy(*SNAPSHOT_KEYS).agg(
        F.max("collected_at").alias("collected_at"),
        F.max_by("seats_consumed", F.when(F.col("seats_consumed").isNotNull(), F.col("page_number"))).alias("total_seats_consumed"),
        F.max_by("seats_purchased", F.when(F.col("seats_purchased").isNotNull(), F.col("page_number"))).alias("total_seats_purchased"),
        F.sum(F.coalesce(F.size("users"), F.lit(0))).cast("int").alias("user_count"),
        F.max("page_number").alias("page_count"),
        F.min("page_number").alias("_first"),
        F.count(F.lit(1)).alias("_pages"),
        F.min(page_ok.cast("int")).alias("_all_ok"),
        F.max_by(F.size("users"), F.col("page_number")).alias("_last_size"),
    )
    complete = (
        (F.col("_first") == 1)
        & (F.col("_pages") == F.col("page_count"))
        & (F.col("_all_ok") == 1)
        & (F.col("_last_size") < PAGE_SIZE)
    )
    return grouped.select(
        "enterprise_slug", "snapshot_date", "collected_at", "total_seats_consumed", "total_seats_purchased",
        "user_count", F.col("page_count").cast("int").alias("page_count"), F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def published_snapshots(pages: DataFrame) -> DataFrame:
    return snapshot_summary(pages).where(F.col("complete"))


def _users(pages: DataFrame) -> DataFrame:
    summary = published_snapshots(pages).select(*SNAPSHOT_KEYS, F.col("collected_at").alias("_snapshot_collected_at"))
    p = parsed_pages(pages).join(summary, list(SNAPSHOT_KEYS), "inner")
    exploded = p.select(*SNAPSHOT_KEYS, "_snapshot_collected_at", F.explode("users").alias("_u"))
    return exploded.select(
        *SNAPSHOT_KEYS, F.col("_snapshot_collected_at").alias("collected_at"), F.from_json("_u", _USER_SCHEMA).alias("u")
    )


def _array_or_empty(name: str):
    return F.coalesce(F.col(f"u.{name}"), F.array().cast("array<string>"))


def roster_users(pages: DataFrame) -> DataFrame:
    users = _users(pages)
    return users.select(
        "snapshot_date", "collected_at", "enterprise_slug",
        F.col("u.github_com_login").alias("github_login"),
        F.col("u.github_com_name").alias("github_name"),
        F.col("u.github_com_profile").alias("github_profile"),
        F.col("u.github_com_user").alias("has_github_com_user"),
        F.col("u.enterprise_server_user").alias("has_enterprise_server_user"),
        _array_or_empty("enterprise_server_user_ids").alias("enterprise_server_user_ids"),
        _array_or_empty("github_com_member_roles").alias("member_roles"),
        _array_or_empty("github_com_enterprise_roles").alias("enterprise_roles"),
        _array_or_empty("github_com_orgs_with_pending_invites").alias("organizations_with_pending_invites"),
        F.col("u.github_com_two_factor_auth").alias("two_factor_authentication_enabled"),
    )


def roster_licenses(pages: DataFrame) -> DataFrame:
    users = _users(pages)
    return users.select(
        "snapshot_date", "collected_at", "enterprise_slug",
        F.col("u.github_com_login").alias("github_login"),
        F.col("u.license_type").alias("license_type"),
        F.col("u.total_user_accounts").try_cast("int").alias("total_user_accounts"),
        F.col("u.github_com_user").alias("has_github_com_user"),
        F.col("u.enterprise_server_user").alias("has_enterprise_server_user"),
        F.col("u.visual_studio_subscription_user").alias("has_visual_studio_subscription"),
        F.col("u.visual_studio_license_status").alias("visual_studio_license_status"),
    )
