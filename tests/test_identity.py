import random

from footfall.operators.identity import build_identity_groups
from footfall.reports.events import device_identity_groups
from footfall.reports.retention import person_retention_weekly
from footfall.reports.retention_sql import RETENTION_WEEKLY_COUNTS_SQL
from footfall.reports.settings import PLACEHOLDER_DEVICES
from footfall.sources.tables import EVENT_LOG
from tests.brute_force import group_by, read_rows
from tests.builders import create_dataframe, write_tables
from tests.compare import assert_matches_sql, assert_same_rows


def flood_fill(rows):
    rows = [row for row in rows if row["device_id"] is not None]
    by_device = group_by(rows, lambda row: row["device_id"])
    by_account = group_by(rows, lambda row: row["account_id"])
    unvisited = set(by_device)
    while unvisited:
        devices, accounts = [unvisited.pop()], set()
        for device in devices:
            for account in (
                {row["account_id"] for row in by_device[device]} - accounts - {None}
            ):
                accounts.add(account)
                linked_devices = {
                    row["device_id"] for row in by_account[account]
                } & unvisited
                unvisited -= linked_devices
                devices.extend(linked_devices)
        yield from (
            (device, min(devices), len(devices), len(accounts)) for device in devices
        )


def test_identity_groups_match_flood_fill(spark, data_dir):
    expected = flood_fill(read_rows(EVENT_LOG, data_dir))
    assert_same_rows(device_identity_groups(spark, data_dir), expected)


def test_person_retention_matches_device_retention_on_resolved_ids(
    spark, sample_dir, tmp_path
):
    rows = read_rows(EVENT_LOG, sample_dir)
    linkable_rows = [row for row in rows if row["device_id"] not in PLACEHOLDER_DEVICES]
    device_to_group = {device: group for device, group, *_ in flood_fill(linkable_rows)}
    resolved_rows = [
        r | {"device_id": device_to_group.get(r["device_id"], r["device_id"])}
        for r in rows
    ]
    data_dir = write_tables(tmp_path, event_log=resolved_rows)
    result = person_retention_weekly(spark, sample_dir)
    assert_matches_sql(result, data_dir, RETENTION_WEEKLY_COUNTS_SQL)


def test_accounts_sharing_only_placeholder_ids_are_not_merged(spark):
    logins = [(device, 1) for device in ("phone", "tablet", *PLACEHOLDER_DEVICES)]
    logins += [(device, 2) for device in ("stranger", *PLACEHOLDER_DEVICES)]
    rows = [{"device_id": device, "account_id": account} for device, account in logins]
    groups = build_identity_groups(
        create_dataframe(spark, EVENT_LOG, rows), PLACEHOLDER_DEVICES
    )
    expected = {device: device for device, _ in logins} | {"tablet": "phone"}
    assert dict(groups.select("device_id", "group_id").collect()) == expected


def test_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(200), 200)
    logins = [
        (f"chain{device}", n + step)
        for n, device in enumerate(chain)
        for step in (0, 1)
    ]
    logins += [(f"kiosk{n}", 1000) for n in range(50)]
    logins += [
        (device, 2000 + n) for n in range(50) for device in ("shared id", f"own{n}")
    ]
    logins += [("alone", None), ("", 3000), (None, 3000), (None, 1000)]
    rows = [{"device_id": device, "account_id": account} for device, account in logins]
    groups = build_identity_groups(create_dataframe(spark, EVENT_LOG, rows))
    assert_same_rows(groups, flood_fill(rows))
