from random import Random

from sessionlens.operators.accounts import with_holders
from sessionlens.sources.schemas import ACCOUNT_SCHEMA
from tests.comparing import assert_rows_equal
from tests.rows import timestamp_at, make_df

ACCOUNT_VERSION_SCHEMA = {
    **ACCOUNT_SCHEMA,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}
BOOKING_SCHEMA = {"org_no": "string", "hqckzh": "string", "booked_at": "timestamp_ntz"}


def test_holders_match_brute_force_when_many_ids_share_an_account(
    spark, like_a_cluster
):
    rng, versions = Random(0), []
    timestamps = [timestamp_at(1000 * step) for step in range(70)]
    for account_id in range(40):
        bounds = [None, *sorted(rng.sample(timestamps, 4)), None]
        intervals = [
            interval for interval in zip(bounds, bounds[1:]) if rng.random() < 0.5
        ]
        for version, interval in enumerate(intervals, 1):
            versions.append(
                (account_id, version, rng.choice(["1"] * 20 + ["2", None]), *interval)
            )
    bookings = [
        ("b", account, booked_at) for account in "123" for booked_at in timestamps
    ]

    def reference_holder(account, booked_at):
        valid_versions = [
            (account_id, version)
            for account_id, version, version_account, start, end in versions
            if version_account == account
            and (start is None or start <= booked_at)
            and (end is None or booked_at < end)
        ]
        return (
            len(valid_versions),
            *min(valid_versions, default=(None, None)),
            None,
            None,
        )

    history = [
        (account_id, None, "b", None, account, None, *interval)
        for account_id, _, account, *interval in versions
    ]
    actual = with_holders(
        make_df(spark, BOOKING_SCHEMA, bookings),
        make_df(spark, ACCOUNT_VERSION_SCHEMA, history),
    )
    assert_rows_equal(
        actual, [(*booking, *reference_holder(*booking[1:])) for booking in bookings]
    )
