"""The job API source: cursor paging, page shapes, retries, and the scan on Spark."""

import os
import uuid

import pytest
from hirelake.sources.api_source import (
    TOTAL_RETRIES,
    PageShapeError,
    get_with_retries,
    page_items_and_cursor,
    plan_requests,
    walk_pages,
)


class PagedApi:
    """A stand-in for the service: serves numbered pages and reads nothing but ``next_page`` to find them."""

    def __init__(self, bodies, failures=()):
        self.bodies, self.failures, self.asked = bodies, list(failures), []

    def get(self, params):
        self.asked.append(dict(params))
        if self.failures:
            return (*self.failures.pop(0), "")
        return 200, {}, self.bodies[int(params.get("next_page", "p0")[1:])]


def made_up_page(n, last):
    following = "null" if n == last else f'"p{n + 1}"'
    return f'{{"data": [{{"id": "{n}a"}}, {{"id": "{n}b"}}], "pagination": {{"next_page": {following}}}}}'


def test_every_page_is_fetched_once():
    api = PagedApi([made_up_page(n, 4) for n in range(5)])
    pages = list(walk_pages(api, "fr", "analyst", 2, 9))
    assert [number for number, *_ in pages] == [1, 2, 3, 4, 5]
    assert [item["id"][0] for *_, body in pages for item in page_items_and_cursor(body)[0]] == list("0011223344")
    assert len(api.asked) == 5 and {asked["location"] for asked in api.asked} == {"FR"}


def test_page_cap_stops_paging():
    t = PagedApi([made_up_page(n, 9) for n in range(10)])
    assert [p[0] for p in walk_pages(t, "gb", "x", 20, 2)] == [1, 2]


def test_bad_shape_raises():
    t = PagedApi(['{"data":{"id":"x"}}'])
    with pytest.raises(PageShapeError, match="as a list"):
        list(walk_pages(t, "za", "x", 20, 5))
    assert page_items_and_cursor('{"pagination":{}}') == ([], None)
    with pytest.raises(PageShapeError):
        page_items_and_cursor('{"data":null}')


def test_retries():
    sleeps = []
    t = PagedApi(['{"data":[]}'], [(429, {"Retry-After": "3"}), (503, {})])
    status, _ = get_with_retries(t, {}, sleep=sleeps.append)
    assert status == 200 and sleeps == [3.0, 2.0]
    t = PagedApi([""], [(500, {})] * 10)
    status, _ = get_with_retries(t, {}, sleep=lambda s: None)
    assert status == 500 and len(t.asked) == TOTAL_RETRIES + 1


def test_request_plan_defaults():
    assert [r["country"] for r in plan_requests(" ZA , gb,, fr", None)] == ["za", "gb", "fr"]
    assert plan_requests(None, None)[0] == {"country": "za", "title": "data engineer", "page_limit": 20,
                                            "max_pages": 5}
    assert plan_requests("", None) == []


class CountedApi:
    """A stand-in for the service that tasks can use: writes down each call; page 3 of France is refused."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, params):
        place = params.get("next_page", "p0")
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(f"{params['location']} {params['title']} {place}")
        if (params["location"], place) == ("FR", "p2"):
            return 404, {}, "gone"
        return 200, {}, made_up_page(int(place[1:]), 4)
