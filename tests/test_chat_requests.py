from kinora.plans import ratings


def test_answers_to_chat_requests(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    write("movies", [(f, f"film {f}") for f in range(12)], "movie_id long, title string")
    write("public_ratings", [(u, f, float((u * f) % 5 + 1), f) for u in (1, 2) for f in range(12)],
          "user_id long, movie_id long, rating double, ts long")
    # Chat turns made up for this test.
    texts = ["user 1, 3 films", "2: 99999999999999999999", "77 5", "99999999999999999999 5", "only 1", None, "1 0"]
    write("conversations", [(i, 0, "user", t) for i, t in enumerate(texts)],
          "conv_id long, turn long, role string, text string")
    found = {}
    for r in ratings.chat_request_answers(spark, str(tmp_path)).collect():
        found.setdefault((r.conv_id, r.status), []).append(r["rank"])
    assert {k: sorted(v, key=str) if None in v else sorted(v) for k, v in found.items()} == {
        (0, "ok"): [1, 2, 3], (1, "ok"): list(range(1, 11)), (2, "unknown"): [None], (3, "unknown"): [None],
        (4, "malformed"): [None], (5, "malformed"): [None]}
