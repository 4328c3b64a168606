"""The paged data source against made-up answers, and stored daily sketches."""

import json

import pytest

from tributary.lake import Lake
from tributary.plans import fixtures, trending
from tributary.sources.paged import PagedApi, PagedReader


class Answers(PagedApi):
    @classmethod
    def name(cls):
        return "made_up_pages"

    def reader(self, schema):
        return AnswersReader(self.options)


class AnswersReader(PagedReader):
    """Two pages a league; the first call for the second page fails, and league 9 is forbidden."""

    calls = 0

    def send(self, params):
        self.calls += 1
        if self.calls == 2:
            raise OSError("lost")
        sizes = {"1": 3, "2": 2}
        records = [{"fixture": {"id": int(params["page"]) * 100 + i, "date": "soon"}, "teams": {"home": {"name": "A"}}}
                   for i in range(sizes[params["page"]])]
        return 403 if params["league"] == "9" else 200, json.dumps({"paging": {"current": int(params["page"]), "total": 2}, "response": records})


@pytest.fixture
def by_value():
    """Workers can't import test modules, so the classes travel whole."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


def test_pages_are_followed_to_the_last(spark, tmp_dir, by_value):
    spark.dataSource.register(Answers)
    wanted = spark.createDataFrame([(1, 2023), (2, 2023), (2, 2023)], "league long, season long")
    got = fixtures.extract_pages(spark, wanted, Lake(root=str(tmp_dir)), "made_up_pages", retry_wait="0", group="1").collect()
    ids = [100, 101, 102, 200, 201]
    assert sorted(map(tuple, got)) == [(league, 2023, i, x // 100, x, "soon", "A", None) for league in (1, 2) for i, x in enumerate(ids)]
    with pytest.raises(Exception, match="HTTP 403"):
        spark.read.format("made_up_pages").options(requests='[{"league": 9}]', retry_wait="0").load().collect()


def test_a_new_day_needs_only_its_own_rows(spark, tmp_dir):
    seen = {day: {f"v{i}" for i in range(day * 300, day * 300 + 3000)} for day in range(1, 31)}
    rows = [("us", f"2024-01-{day:02}", v) for day, videos in seen.items() for v in videos]
    frame = spark.createDataFrame([*rows, ("us", "soon", "x"), ("gb", "2024-01-05", None)], "region string, trending_date string, video_id string")
    for part in ("trending_date < '2024-01-20'", "trending_date >= '2024-01-20'", "trending_date = '2024-01-07'"):
        trending.add_reach(frame.where(part), f"{tmp_dir}/reach")
    got = {(r["region"], r["trending_date"].day): r["videos_28d"] for r in trending.read_reach(spark, f"{tmp_dir}/reach").collect()}
    assert got.pop(("gb", 5)) == 0 and set(got) == {("us", day) for day in seen}
    for (_, day), n in got.items():
        assert n == pytest.approx(len(set().union(*(seen[d] for d in range(max(1, day - 27), day + 1)))), rel=0.05)
