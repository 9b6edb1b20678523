"""The tag weight fold against a plain Python replay of the site log."""

import ast
import math

import pytest

from kinora.plans import site


def _lst(text):
    try:
        v = ast.literal_eval(text) if text else []
    except (ValueError, SyntaxError):
        return []
    out = []
    for x in v if isinstance(v, list) else []:
        if x is not None and x not in out:
            out.append(x)
    return out


def _facets(m):
    out = [("info_movie_type", g) for g in _lst(m.genres)]
    out += [("info_movie_tag", c) for c in _lst(m.countries)] + [("info_movie_tag", lang) for lang in _lst(m.languages)]
    if m.year is not None and m.year != 0:
        out.append(("info_movie_tag", str(m.year)))
    seen = []
    for f in out:
        if f not in seen:
            seen.append(f)
    return seen


def _comma(text):
    out = []
    for p in (text or "").split(","):
        p = p.strip(" ")
        if p and p not in out:
            out.append(p)
    return out


def replay(events, movies, tags):
    facets = {m.movie_id: _facets(m) for m in movies}
    state = {}
    for t in tags:
        k = (t.user_id, t.tag_type, t.tag_name)
        best = state.get(k)
        if best is None or (t.create_time, t.tag_weight) > best[0]:
            state[k] = ((t.create_time, t.tag_weight), t.tag_weight)
    weights = {k: v[1] for k, v in state.items()}
    stored = {}
    for t in tags:
        stored.setdefault((t.user_id, t.tag_type), set()).add(t.tag_name)

    def apply(user, tag_type, name, op, value):
        k = (user, tag_type, name)
        old = weights.get(k)
        if old is None:
            new = value if tag_type in ("rating_movie_id", "comment_movie_id") else (2 if tag_type == "info_movie_tag" else 5)
        elif op == "set":
            new = value
        else:
            new = 5 + value if old == 0 else old + value
        weights[k] = new

    likes, ratings, comments, deleted, prior = {}, {}, {}, set(), {}
    uniq = {}
    for e in events:
        uniq.setdefault(e.event_id, e)
    for e in sorted(uniq.values(), key=lambda r: (r.ts, r.event_id)):
        a = (e.action or "").strip(" ").lower()
        u, f = e.user_id, e.movie_id
        if a == "comment" and e.comment_id is not None and u is not None and f is not None \
                and (e.title or "").strip(" ") and (e.content or "").strip(" ") and e.comment_id not in comments:
            comments[e.comment_id] = e
        if u is None:
            continue
        if a == "browse" and f in facets:
            for ft, fn in facets[f]:
                apply(u, ft, fn, "add", 1)
        elif a == "like" and f in facets:
            on = not likes.get((u, f), False)
            likes[(u, f)] = on
            apply(u, "like_movie_id", str(f), "set", 5 if on else 0)
            for ft, fn in facets[f]:
                apply(u, ft, fn, "add", 3 if on else -3)
        elif a == "rate" and f in facets and e.rating is not None and 1 <= e.rating <= 5:
            d = e.rating - ratings.get((u, f), 0)
            ratings[(u, f)] = e.rating
            for ft, fn in [("rating_movie_id", str(f))] + facets[f]:
                apply(u, ft, fn, "add", d)
        elif a == "comment" and f in facets and (e.title or "").strip(" ") and (e.content or "").strip(" ") \
                and e.emotion is not None:
            g = math.floor(e.emotion / 10) - 5
            for ft, fn in [("comment_movie_id", str(f))] + facets[f]:
                apply(u, ft, fn, "add", g)
        elif a == "uncomment" and e.comment_id in comments and e.comment_id not in deleted:
            c = comments[e.comment_id]
            if c.user_id == u and (e.ts, e.event_id) > (c.ts, c.event_id):
                deleted.add(e.comment_id)
                if c.movie_id in facets and c.emotion is not None:
                    g = math.floor(c.emotion / 10) - 5
                    for ft, fn in [("comment_movie_id", str(c.movie_id))] + facets[c.movie_id]:
                        apply(u, ft, fn, "add", -g)
        elif a == "search" and (e.search_key or "").strip(" "):
            tt = "info_movie_type" if e.search_type == "genres" else "info_movie_tag"
            apply(u, tt, e.search_key.strip(" "), "add", 3)
        elif a in ("register", "edit_profile") and e.profile is not None:
            op, val = ("set", 5) if a == "register" else ("add", 1)
            p = e.profile
            for attr, tt in (("gender", "info_gender"), ("age", "info_age"), ("province", "info_province"),
                             ("city", "info_city"), ("district", "info_district")):
                v = p[attr]
                v = None if v is None else str(v).strip(" ")
                if v:
                    apply(u, tt, v, op, val)
            for attr, tt in (("prefers", "info_movie_type"), ("hobbies", "info_hobbies")):
                chosen = _comma(p[attr])
                for name in chosen:
                    apply(u, tt, name, op, val)
                if chosen:
                    held = stored.get((u, tt), set()) | prior.get((u, tt), set())
                    for name in sorted(held - set(chosen)):
                        apply(u, tt, name, "set", 0)
                prior.setdefault((u, tt), set()).update(chosen)
    return weights


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_fold_equals_python_replay(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    exp = replay(spark.read.parquet(f"{d}/site_events.parquet").collect(),
                 spark.read.parquet(f"{d}/movies.parquet").collect(),
                 spark.read.parquet(f"{d}/interest_tags.parquet").collect())
    got = {(r.user_id, r.tag_type, r.tag_name): r.tag_weight for r in site.tag_weight_fold(spark, d).collect()}
    assert got == exp
