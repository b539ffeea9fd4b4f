"""Fuzz the parsers against their reference SQL using randomly mutated synthetic inputs."""

import random

import pytest

from tests.support import (
    ARCHIVE,
    CSV_LINE,
    LOG,
    MEMBER,
    assert_same_rows,
    collect_dicts,
    make_df,
    numbered,
)
from throttlescope.operators import logs
from throttlescope.schemas import FEED_LINES, FILE_LINES, LOGS
from throttlescope.sources import batches, feeds, whois

FUZZ_FRAGMENTS = [
    *'0159 .,:;-|/"\n\r\t\0xZé\u0085 ',
    "",
    "",
    "99999999999",
    "NULL",
    '""',
]

VALID_FEED_LINES = {
    "country_ranges": '"10.0.0.0","10.0.0.9",{n},"167772169","NA","Land, ""New"""',
    "city_blocks": '"{n}",167772169,"17"',
    "city_locations": '{n},"XA","01","Town","007",52.3958,-90.6916,501,"042"',
    "regions": 'XA,{n},"Upper, Lower"',
    "asn_map": "17,{n}",
    "isp_names": "{n},A \"B\" 'C' ",
    "time_zones": '{n},"XA","XAQ","Land",41.5576,-141.4352,"Coin","Europe/Paris"',
}


@pytest.fixture
def damage():
    rng = random.Random(0)

    def mutate(text: str, max_mutations: int = 2) -> str:
        for _ in range(rng.randint(0, max_mutations)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(FUZZ_FRAGMENTS) + text[pos + rng.randrange(2) :]
            )
        return text

    return mutate


def test_log_parsing_matches_reference_sql(spark, sample, damage):
    rows = [
        (damage(ARCHIVE, 1), damage(MEMBER, 1), damage(LOG, 3)) for _ in range(4000)
    ]
    logs_df = make_df(spark, LOGS, rows).repartition(4)
    for name in (
        "extract_shaper",
        "extract_capacity_header",
        "extract_identity",
        "parse_logs",
    ):
        actual = collect_dicts(getattr(logs, name)(logs_df).drop("log_text"))
        assert_same_rows(actual, sample.plain(name, probe_logs=rows))


def test_csv_parsing_matches_reference_sql(spark, sample, damage):
    rows = numbered("a.csv", (damage(CSV_LINE) for _ in range(5000)))
    df = make_df(spark, FILE_LINES, rows).repartition(4)
    validated_df = batches.validate_lines(df).drop("line")
    parsed_df = batches.parse_valid_tests(df)
    assert_same_rows(
        collect_dicts(validated_df), sample.plain("validate_rows", batch_lines=rows)
    )
    assert_same_rows(
        collect_dicts(parsed_df), sample.plain("read_test_csv", batch_lines=rows)
    )


def test_whois_parsing_matches_reference_sql(spark, sample, damage):
    lines = (
        damage(f"64512  | 10.0.0.{n % 2000} | XA | 2004-02-29 | A NAME")
        for n in range(4000)
    )
    rows = numbered("a.txt", lines)
    actual = collect_dicts(
        whois.parse_whois(make_df(spark, FILE_LINES, rows).repartition(4))
    )
    assert_same_rows(actual, sample.plain("parse_whois", whois_lines=rows))


@pytest.mark.parametrize("feed", feeds.ALL_FEEDS, ids=lambda feed: feed.name)
def test_feed_parsing_matches_reference_sql(spark, sample, damage, feed):
    lines = (damage(VALID_FEED_LINES[feed.name].format(n=n)) for n in range(2000))
    rows = numbered(feed.name, lines)
    actual = collect_dicts(
        feeds.load_feed(make_df(spark, FEED_LINES, rows).repartition(4), feed)
    )
    assert_same_rows(actual, sample.plain(f"read_{feed.name}", feed_lines=rows))
