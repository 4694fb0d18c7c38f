"""Feed exposure and inherited verdicts against plain loops over the small tables."""

from collections import Counter, defaultdict

from newsflow.plans import batch
from newsflow.sources import tables


def test_exposure_equals_a_plain_count(spark, small):
    labels = {r.id: r.prediction_label for r in batch.scan_store_latest(spark, small).collect()}
    places, posts = Counter(), defaultdict(set)
    for r in batch.flatten_listing_sightings(spark, small).collect():
        if r.id:
            key = r.feed_url, r.fetched_at.date(), labels.get(r.id, "")
            places[key] += 1
            posts[key].add(r.id)
    whole = Counter()
    for (feed, day, _), n in places.items():
        whole[feed, day] += n
    found = {(r.feed_url, r.day, r.label): (r.places, r.posts, round(r.share, 9))
             for r in batch.feed_exposure_by_label(spark, small).collect()}
    assert found == {k: (n, len(posts[k]), round(n / whole[k[:2]], 9)) for k, n in places.items()}


def test_known_verdicts_equal_a_plain_search(spark, small):
    def headline(text):
        return " ".join((text or "").lower().split())

    judged = [(headline(r.title), r.post_id, r.verdict.strip().lower()) for r in tables.headline_labels(spark, small).collect() if r.verdict]
    want = {}
    for post in batch.scan_store_latest(spark, small).collect():
        votes = Counter(v for title, on, v in judged if title and title == headline(post.title) and on != post.id and v in ("fake", "real"))
        if votes:
            fake, real = votes["fake"], votes["real"]
            want[post.id] = (fake, real, "FAKE" if fake > real else "REAL" if real > fake else None)
    found = {r.id: (r.fake_votes, r.real_votes, r.known_verdict) for r in batch.match_headlines_to_verdicts(spark, small).collect()}
    assert want and found == want
