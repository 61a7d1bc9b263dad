"""Campaign jobs against SQL and hand-made cases.  Hand-written rows are made up for the test."""

import datetime as dt

import pytest

from comparing import ODD, SF, assert_same
from tagwise.operators.audiences import birthday_age_groups
from tagwise.operators.campaigns import campaign_attribution, campaign_earnings
from tagwise.operators.events import clean_behavior_events, event_cleaning_counts, unusable_behavior_events
from tagwise.plans import campaigns as C

DIRS = pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
EVENT = "seq long, user_id string, event_type string, category string, brand string, price double, search_keywords string, event_ts string, device string, extra_info map<string,string>"
JOBS = ["clean_behavior_events", "event_cleaning_counts", "campaign_attribution", "birthday_age_groups", "audience_tag_index", "search_keyword_revenue"]


@DIRS
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, tables_dir, name):
    assert_same(getattr(C, name)(spark, tables_dir), getattr(C, f"{name.upper()}_SQL"), tables_dir)


@DIRS
def test_requests_name_their_product(spark, tables_dir):
    requests = C.comment_requests(spark, tables_dir)
    assert_same(requests.drop("tone", "prompt"), C.COMMENT_REQUEST_LINES_SQL, tables_dir)
    rows = requests.collect()
    assert all((r.product_id if r.product_name is None else r.product_name) in r.prompt and r.tone in r.prompt for r in rows)
    again = {(r.order_id, r.line_no): r.tone for r in C.comment_requests(spark, tables_dir).repartition(5).collect()}
    assert again == {(r.order_id, r.line_no): r.tone for r in rows}
    assert len(rows) < 1000 or 0.34 < sum(r.tone == "bad" for r in rows) / len(rows) < 0.46


def event(seq, user="u", kind="browse", at="1790000000", price=1.0, **info):
    return (seq, user, kind, "c", None, price, None, at, None, info or None)


def test_retries_and_unusable_events(spark):
    rows = [
        event(1, kind=" PurchasE ", a="1", b="2"), event(2, kind=" PurchasE ", b="2", a="1"), event(3, None), event(4, ""), event(5, at="17x"), event(6, at=""),
        event(7, at="0001790000000000"), event(8, at="9" * 40), event(9, at="253402300800000"), event(10, at="179\n"), event(11, kind=" "),
    ]
    events = spark.createDataFrame(rows, EVENT)
    clean = {r.seq: r for r in clean_behavior_events(events).collect()}
    assert set(clean) == {1, 7, 11} and clean[1].event_type == "purchase" and clean[11].event_type is None
    assert clean[1].event_time == clean[7].event_time
    assert {r.seq: r.reason for r in unusable_behavior_events(events).collect()} == {3: "no user", 4: "no user"} | dict.fromkeys([5, 6, 8, 9, 10], "unusable time")
    assert tuple(event_cleaning_counts(events).first()) == (3, 1, 7, 11)
    assert tuple(event_cleaning_counts(events.limit(0)).first()) == (0, 0, 0, 0)


def test_last_contact_of_the_week_earns_the_purchase(spark):
    hour, start = 3600, 1_790_000_000
    rows = [
        event(1, at=str(start), campaign="a"), event(2, at=str(start), campaign="b", channel="app"),  # one moment: the greater seq counts
        event(3, kind="purchase", at=str(start + 168 * hour)), event(4, kind="purchase", at=str(start + 168 * hour + 1)),
        event(9, kind="purchase", at=str(start), campaign="none"), event(5, "v", "purchase", str(start), campaign="own"), event(6, "w", "purchase", str(start), None),
    ]
    found = campaign_attribution(clean_behavior_events(spark.createDataFrame(rows, EVENT)))
    assert {r.seq: (r.contact_seq, r.campaign, r.channel) for r in found.collect()} == {
        3: (2, "b", "app"), 4: (None, None, None), 9: (2, "b", "app"), 5: (5, "own", None), 6: (None, None, None)
    }
    assert {r.campaign: (r.purchases, r.buyers, float(r.revenue)) for r in campaign_earnings(found).collect()} == {"b": (2, 1, 2.0), "own": (1, 1, 1.0), None: (2, 2, 1.0)}


def test_ages_on_leap_days_and_ties(spark):
    rows = [
        ("leap", 1, "2000-02-29", "device"), ("tie", 2, "1990-01-01", "verified"), ("tie", 3, "1980-01-01", "verified"), ("none", 4, "1990-02-30", "device"),
        ("agree", 5, "2010-05-05", "historical_shopping"), ("agree", 6, "2010-05-05", "customer_service"), ("agree", 7, "1970-01-01", "device"), ("odd", 8, "1990-01-01", "Verified"),
    ]
    profiles = spark.createDataFrame(rows, "user_id string, seq long, birthday string, data_source string")
    found = {r.user_id: r for r in birthday_age_groups(profiles, "2025-02-28").collect()}
    assert set(found) == {"leap", "tie", "agree"}
    assert (found["leap"].age, found["leap"].age_group) == (24, "18-24") and found["tie"].birthday == dt.date(1980, 1, 1)
    assert (found["agree"].age, found["agree"].age_group, found["agree"].confidence) == (14, None, 130 / 230)
    assert {r.user_id: r.age for r in birthday_age_groups(profiles, "2025-03-01").collect()}["leap"] == 25
