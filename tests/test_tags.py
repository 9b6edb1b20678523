def test_stream_fold_equals_batch_fold(spark, sf001):
    from kinora.plans import site
    from kinora.streaming import jobs

    batch = sorted(site.tag_weight_fold(spark, sf001).collect())
    stream = sorted(jobs.tag_weight_stream(spark, sf001).collect())
    assert batch == stream
