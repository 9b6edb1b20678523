"""Shelves, comments and film states against plain loops over the odd tables."""

import ast
from collections import defaultdict
from hashlib import md5

import pytest

from kinora.plans import site

from .helpers import norm


def sample(names, key, n):
    ordered = sorted(names, key=lambda x: (md5(f"42|{key}|{x}".encode()).hexdigest(), x))
    return ordered[:n]


def literal(text):
    try:
        found = ast.literal_eval(text or "[]")
    except (SyntaxError, ValueError):
        found = []
    return [x for x in found if x is not None] if isinstance(found, list) else []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_home_shelves(spark, data_root, folder):
    films = defaultdict(set)
    for r in spark.read.parquet(f"{data_root}/{folder}/movies.parquet").collect():
        for name in literal(r.tags) + literal(r.genres):
            films[name].add(r.movie_id)
    expected = []
    for r in spark.read.parquet(f"{data_root}/{folder}/accounts.parquet").collect():
        names = [p for p in (r.prefers or "").split(",") if p]
        if len(names) < 4:
            names += [g for g in ("动作", "科幻", "爱情", "喜剧") if g not in names][:4 - len(names)]
        for name in set(sample(names, r.user_id, 4)):
            pool = sorted(films[name])[:300]
            expected += [(r.user_id, name, m) for m in sample(pool, f"{r.user_id}|{name}", 5)]
    assert expected
    assert norm(site.home_shelves(spark, f"{data_root}/{folder}").collect()) == norm(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_comments_and_film_states(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{data}/movies.parquet").collect()}
    events = {r.event_id: r for r in spark.read.parquet(f"{data}/site_events.parquet").collect()}.values()
    comments, deletions, ratings, likes, browsed = {}, {}, {}, defaultdict(int), set()
    for e in sorted(events, key=lambda e: (e.ts, e.event_id)):
        action, pair = e.action.strip(" ").lower(), (e.user_id, e.movie_id)
        if action == "uncomment":
            deletions.setdefault((e.comment_id, e.user_id), e.ts)
        if None in pair:
            continue
        if action == "comment" and e.comment_id is not None and (e.title or "").strip(" ") and (
                e.content or "").strip(" "):
            comments.setdefault(e.comment_id, e)
        elif action == "browse" and e.movie_id in titles:
            browsed.add(pair)
        elif action == "like":
            likes[pair] += 1
        elif action == "rate" and e.rating is not None and 1 <= e.rating <= 5:
            ratings[pair] = e.rating
    rows, live = [], defaultdict(list)
    for comment_id, e in sorted(comments.items()):
        deleted = deletions.get((comment_id, e.user_id))
        rows.append((comment_id, e.user_id, e.movie_id, e.title, e.content, e.emotion, e.ts, deleted is None, deleted))
        if deleted is None:
            live[e.user_id, e.movie_id].append(comment_id)
    assert norm(site.current_comments(spark, data).collect()) == norm(rows)
    states = [(*p, titles[p[1]], ratings.get(p), likes[p] % 2 == 1, live.get(p, [])) for p in browsed]
    assert norm(site.item_user_state(spark, data).collect()) == norm(states)
