"""Model quality bounds, calibration and save/load equality."""

from pyspark.sql import functions as F

from parasol.operators import fraud
from parasol.plans import fraud as fraud_jobs
from parasol.plans import models as model_jobs
from parasol.plans.zones import _tables


def test_forest_calibration_and_reload(spark, data_dir, tmp_path):
    tb = _tables(spark, f"{data_dir}/sf0.01")
    model, feats = fraud_jobs.fit_forest(tb)
    assert len(model.trees) == 200 and model.psi == 256
    assert abs(model.flagged_share - 0.08) <= 0.01
    scored = fraud.anomaly_scores(model, feats)
    stats = scored.agg(F.min("base_score"), F.max("base_score"), F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0 <= stats[0] <= stats[1] <= 10 and 0 <= stats[2] <= stats[3] <= 10
    model.save(spark, str(tmp_path / "forest"))
    again = fraud.IsolationForestModel.load(spark, str(tmp_path / "forest"))
    a = {r.claim_id: r.raw_score for r in model.raw_scores(feats.select("claim_id", *fraud.MODEL_FEATURES)).collect()}
    b = {r.claim_id: r.raw_score for r in again.raw_scores(feats.select("claim_id", *fraud.MODEL_FEATURES)).collect()}
    assert a == b


def test_model_layering_never_lowers_rule_score(spark, data_dir):
    out = fraud_jobs.fraud_decisions_with_model(spark, f"{data_dir}/sf0.01")
    rules = fraud_jobs.claim_fraud_decisions(spark, f"{data_dir}/sf0.01").select(
        "claim_id", F.col("fraud_score").cast("double").alias("rule"))
    j = out.join(rules, "claim_id")
    assert j.filter(F.col("fraud_score") < F.col("rule")).count() == 0
    assert j.filter((F.col("model_score") <= 3) & (F.col("fraud_score") != F.col("rule"))).count() == 0


def test_premium_model_beats_half_the_spread(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    tb = _tables(spark, root)
    model, report = model_jobs.load_or_train(spark, tb, str(tmp_path / "premium"), force=True)
    rows = model_jobs.training_rows(tb)
    _, test = rows.withColumn("past_claims", F.col("past_claims").cast("double")).randomSplit([0.8, 0.2], seed=42)
    mean = test.agg(F.avg("label")).first()[0]
    mad = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert report["train_rows"] + report["test_rows"] == report["rows"]
    assert report["mae"] < mad / 2
    priced = model_jobs.premium_model_predict(spark, root, model_dir=str(tmp_path / "premium"))
    assert priced.filter(F.col("premium") < 30).count() == 0


def test_sweep_with_forest_never_scores_below_rules(spark, data_dir):
    from parasol.plans import claims as claim_jobs

    root = f"{data_dir}/sf0.01"
    tb = _tables(spark, root)
    model, _ = fraud_jobs.fit_forest(tb)
    plain = claim_jobs.claim_sweep(spark, root).select("policy_id", F.col("fraud_score").alias("rule"))
    layered = claim_jobs.claim_sweep(spark, root, model=model)
    j = layered.join(plain, "policy_id")
    assert j.count() == plain.count() > 0
    assert j.filter(F.col("fraud_score") < F.col("rule")).count() == 0


def _walk(nodes, x):
    """Path length of one row in one tree, node by node."""
    i, depth = 0, 0
    while nodes[i][1] >= 0:
        f, thr = int(nodes[i][1]), nodes[i][2]
        i = int(nodes[i][3]) if x[f] < thr else int(nodes[i][4])
        depth += 1
    return depth + fraud._c(nodes[i][5])


def test_forest_scores_equal_a_plain_tree_walk(spark, data_dir):
    tb = _tables(spark, f"{data_dir}/sf0.01")
    model, feats = fraud_jobs.fit_forest(tb)
    rows = feats.orderBy("claim_id").limit(25).collect()
    scored = {r.claim_id: r.raw_score for r in model.raw_scores(
        feats.filter(F.col("claim_id").isin([r.claim_id for r in rows])).select("claim_id", *fraud.MODEL_FEATURES)).collect()}
    cpsi = fraud._c(model.psi)
    for r in rows:
        x = [(float(getattr(r, c)) - m) / s for c, m, s in zip(fraud.MODEL_FEATURES, model.mean, model.std)]
        mean_h = sum(_walk(nodes.tolist(), x) for nodes in model.trees.values()) / len(model.trees)
        assert abs(scored[r.claim_id] - (-(2 ** (-mean_h / cpsi)) - model.offset)) < 1e-9


def test_detection_rate_recomputed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tb = _tables(spark, root)
    got = fraud_jobs.fraud_detection_rate(spark, root).first()
    scores = {r.claim_id: r.is_anomaly for r in fraud_jobs.fraud_anomaly_score(spark, root).collect()}
    fraud_ids = {r.claim_id for r in tb.claim_reviews.filter(F.col("confirmed_fraud")).collect()} & set(scores)
    assert got.fraud_rows == len(fraud_ids)
    assert got.detected == sum(1 for c in fraud_ids if scores[c])


def test_quote_with_model_differs_from_the_formula_in_price_alone(spark, data_dir, tmp_path):
    from parasol.plans.pricing import weekly_quote

    tb = _tables(spark, f"{data_dir}/sf0.001")
    where = str(tmp_path / "premium")
    model_jobs.load_or_train(spark, tb, where, rounds=2)
    quotes = model_jobs.weekly_quote_with_model(spark, tb, model_dir=where).cache()
    plain = weekly_quote(spark, tb)
    assert quotes.columns == plain.columns and quotes.filter("NOT ml_powered OR premium < 30").isEmpty()
    rest = [c for c in plain.columns if c not in ("premium", "ml_powered")]
    assert quotes.count() == plain.count() and quotes.select(rest).exceptAll(plain.select(rest)).isEmpty()


def test_path_lengths_equal_a_walk_with_missing_values_and_bare_leaves():
    import numpy as np

    rng = np.random.default_rng(3)
    trees = [np.array(fraud._grow(rng.normal(size=(n, 6)), rng, 8), float) for n in (1, 2, 40, 256)]
    x = rng.normal(size=(50, 6))
    x[::7, 2] = np.nan
    want = [sum(_walk(t.tolist(), row) for t in trees) / len(trees) for row in x]
    assert np.allclose(fraud._path_lengths(x, [fraud._steps(t) for t in trees]), want, rtol=1e-12)


def test_boosting_starts_no_task_for_a_handful_of_rows(spark):
    from parasol.operators import models

    rows = spark.range(400).select(*[(F.col("id") * (i + 3) % 17).cast("double").alias(c) for i, c in enumerate(models.FEATURES)],
                                   (F.col("id") % 17).cast("double").alias("label")).repartition(40)
    spark.sparkContext.setJobGroup("boosting", "boosting")
    _, report = models.train_premium_model(rows, rounds=5)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("boosting") for s in tracker.getJobInfo(j).stageIds]
    assert report["rows"] == 400 and stages
    assert sum(s is not None and s.numTasks >= 40 for s in stages) < len(stages) / 2


def test_samples_of_trees_are_drawn_in_compiled_code(spark):
    rows = spark.range(5000).select(F.col("id").alias("claim_id"))
    picked = fraud.tree_samples(rows, 5000, 64, 20, 42)
    assert "lambdafunction" not in picked._jdf.queryExecution().executedPlan().toString()
    counts = picked.groupBy("_tree").agg(F.count("*").alias("n"), F.countDistinct("claim_id").alias("ids")).collect()
    assert len(counts) == 20 and all(r.n == r.ids == 64 for r in counts)


def _priced_rows(spark, n):
    from parasol.operators import models

    return spark.range(n).select(F.col("id").alias("user_id"), *[(F.col("id") * (i + 3) % 17).cast("double").alias(c)
                                                                for i, c in enumerate(models.FEATURES)], (F.col("id") % 17 + 40).cast("double").alias("label"))


def test_more_boosting_rounds_start_no_more_jobs(spark):
    from parasol.operators import models

    rows, jobs = _priced_rows(spark, 300), []
    for rounds in (2, 9):
        spark.sparkContext.setJobGroup(f"rounds-{rounds}", "boosting")
        model, _ = models.train_premium_model(rows, rounds=rounds)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
        assert len(model.trees) == rounds
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_premium_model_learns_from_every_share_and_survives_saving(spark, tmp_path, monkeypatch):
    from parasol.operators import models

    monkeypatch.setattr(models, "ROWS_PER_SHARE", 200)
    rows = _priced_rows(spark, 1000)
    model, report = models.train_premium_model(rows)
    assert model.trees["share"].nunique() == report["train_rows"] // 200 + 1 and len(model.trees) == 200 * model.trees["share"].nunique()
    assert report["mae"] < 0.1
    model.save(spark, str(tmp_path / "model"))
    odd = rows.limit(20).unionByName(rows.limit(5).withColumn(models.FEATURES[0], F.lit(None).cast("double")))
    prices = [sorted(map(tuple, models.predict_premium(m, odd).collect()))
              for m in (model, models.PremiumModel.load(spark, str(tmp_path / "model")))]
    assert prices[0] == prices[1] and len(prices[0]) == 25


def test_boosted_leaves_hold_the_least_number_of_rows():
    import numpy as np

    from parasol.operators.models import boosted_trees

    x = np.arange(12.0).reshape(-1, 1)
    (features, splits, leaves), = boosted_trees(x, (x[:, 0] > 10) * 12.0, 1, step=1.0, min_leaf=5)
    assert splits[0] == 6.5 and np.isinf(splits[1:]).all()
    assert np.allclose([leaves[0], leaves[8]], [0, 2.4])


def test_quote_trains_a_model_if_none_is_saved_also_without_arrow(spark, data_dir, tmp_path):
    tb, arrow = _tables(spark, f"{data_dir}/sf0.001"), "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, False)
    try:
        quotes = [sorted(map(tuple, model_jobs.weekly_quote_with_model(spark, tb, model_dir=str(tmp_path)).collect()))
                  for _ in range(2)]
    finally:
        spark.conf.set(arrow, before)
    assert quotes[0] == quotes[1] != []
