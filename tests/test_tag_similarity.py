"""Tag-profile similarity neighbours against a plain Python version."""

import math

import pytest

from kinora.plans import site


def _profiles(rows):
    best, first = {}, {}
    for r in rows:
        k = (r.user_id, r.tag_type, r.tag_name)
        best[k] = max(best.get(k, r.tag_weight), r.tag_weight)
        s = (r.user_id, r.tag_type)
        if s not in first or (r.create_time, r.tag_name) < first[s]:
            first[s] = (r.create_time, r.tag_name)
    users = {}
    for (u, t, n), w in best.items():
        p = users.setdefault(u, {})
        p.setdefault(t, []).append((n, w))
    out = {}
    for u, p in users.items():
        def ordered(t):
            return [(n, w) for n, w in sorted(p.get(t, []), key=lambda x: (-x[1], x[0]))]

        def names(t):
            return sorted({n for n, _ in p.get(t, [])})

        def scalar(t):
            return first[(u, t)][1] if (u, t) in first else None

        out[u] = {"tags": ordered("info_movie_tag"), "types": ordered("info_movie_type"),
                  "likes": names("like_movie_id"), "rated": names("rating_movie_id"), "hobbies": names("info_hobbies"),
                  "gender": scalar("info_gender"), "age": scalar("info_age"), "province": scalar("info_province"),
                  "city": scalar("info_city"), "phone_city": scalar("info_phone_city")}
    return out


def _c(a, b):
    if not a and not b:
        return 1.0
    if not a or not b:
        return 0.0
    return len(set(a) & set(b)) / math.sqrt(len(a) * len(b))


def _d(x, y):
    if (not x and not y) or x == y:
        return 1.0
    nx, ny = [n for n, _ in x], [n for n, _ in y]
    bonus = sum(w for i, w in enumerate((0.5, 0.3, 0.2)) if i < len(nx) and i < len(ny) and nx[i] == ny[i])
    return (_c(nx, ny) + bonus) / 2


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _sim(a, b):
    if a["age"] is None and b["age"] is None:
        age = 1
    else:
        ia, ib = _int(a["age"]), _int(b["age"])
        age = 1 if ia is not None and ib is not None and ib - 3 <= ia <= ib + 2 else 0
    eq = sum(1 for k in ("city", "gender", "phone_city", "province") if a[k] == b[k])
    s = (2 * _d(a["tags"], b["tags"]) + 2 * _d(a["types"], b["types"]) + _c(a["likes"], b["likes"])
         + _c(a["rated"], b["rated"]) + _c(a["hobbies"], b["hobbies"]) + age + 0.5 * eq) / 10
    return round(s, 9)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_tag_neighbors_equal_python(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    prof = _profiles(spark.read.parquet(f"{d}/interest_tags.parquet").collect())
    exp = {}
    for a, pa in prof.items():
        cands = sorted(((-_sim(pa, pb), b) for b, pb in prof.items() if b != a and _sim(pa, pb) >= 0.5))[:300]
        for rank, (ns, b) in enumerate(cands, 1):
            exp[(a, b)] = (-ns, rank)
    got = {(r.user_id, r.neighbor_id): (r.sim, r.rank) for r in site.tag_similarity_neighbors(spark, d).collect()}
    assert got.keys() == exp.keys()
    for k, (s, rank) in exp.items():
        assert got[k][0] == pytest.approx(s, abs=1e-9) and got[k][1] == rank


def _comma(text):
    out = []
    for p in (text or "").split(","):
        p = p.strip(" ")
        if p and p not in out:
            out.append(p)
    return out


def _blank_null(v):
    v = None if v is None else v.strip(" ")
    return v or None


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_profile_neighbors_equal_python(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    acc = [r for r in spark.read.parquet(f"{d}/accounts.parquet").collect() if r.user_status == 1]
    prof = {r.user_id: (_comma(r.prefers), _comma(r.hobbies), _blank_null(r.gender), _blank_null(r.province),
                        _blank_null(r.city), _blank_null(r.district)) for r in acc}

    def sim(a, b):
        s = (5 * _c(a[0], b[0]) + 2 * _c(a[1], b[1]) + (a[2] == b[2]) + (a[3] == b[3]) + 0.5 * (a[4] == b[4])
             + 0.5 * (a[5] == b[5])) / 10
        return round(s, 9)

    exp = {}
    for a, pa in prof.items():
        cands = sorted((-sim(pa, pb), b) for b, pb in prof.items() if b != a and sim(pa, pb) >= 0.5)[:300]
        for rank, (ns, b) in enumerate(cands, 1):
            exp[(a, b)] = (-ns, rank)
    got = {(r.user_id, r.neighbor_id): (r.sim, r.rank) for r in site.profile_similarity_neighbors(spark, d).collect()}
    assert got.keys() == exp.keys()
    for k, (s, rank) in exp.items():
        assert got[k][0] == pytest.approx(s, abs=1e-9) and got[k][1] == rank
