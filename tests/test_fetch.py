"""Polite fetching: each URL once, at most two open requests per host, failures as rows."""

import time
from freshet.sources import fetch

def _timing_transport(log_path):
    def transport(url, timeout):
        began = time.monotonic()
        time.sleep(0.05)
        with open(log_path, "a") as f:
            f.write(f"{url.split('/')[2]} {began} {time.monotonic()}\n")
        if "broken" in url:
            raise ConnectionError("refused")
        return 200, {"Content-Type": "text/html", "Last-Modified": "Tue, 03 Jan 2023 00:00:00 GMT"}, "<p>ok</p>"
    return transport


def _peak_overlap(intervals):
    events = sorted([(b, 1) for b, _ in intervals] + [(e, -1) for _, e in intervals])
    peak = now = 0
    for _, step in events:
        now += step
        peak = max(peak, now)
    return peak


def test_each_url_once_and_host_limit(spark, tmp_path):
    log = tmp_path / "log.txt"
    # Made-up URLs for the test: one busy host, a few others, a failing one and repeats.
    urls = [f"https://busy.example/p{i}" for i in range(30)] + [f"https://h{i}.example/x" for i in range(5)]
    urls += ["https://broken.example/x", "https://busy.example/p1", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = fetch.fetch_urls(df, _timing_transport(str(log)), partitions=4).collect()
    assert sorted(r.url for r in got) == sorted(set(u for u in urls if u))
    broken = [r for r in got if r.url.startswith("https://broken")][0]
    assert broken.status is None and "refused" in broken.error
    ok = [r for r in got if r.status == 200]
    assert len(ok) == 35 and all(r.content_type == "text/html" and r.body == "<p>ok</p>" for r in ok)
    busy = [(float(b), float(e)) for h, b, e in (x.split() for x in log.read_text().strip().split("\n"))
            if h == "busy.example"]
    assert len(busy) == 30 and _peak_overlap(busy) <= 2
