"""The damage-risk pipeline learns a planted signal and scores held-out rows well."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wxstrike.plans import risk


def test_model_learns_visibility_signal(spark):
    # Made-up training rows: damage is likely in poor visibility and at low height.
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        vis = rng.choice([800.0, 3000.0, 8000.0, 16000.0])
        height = rng.uniform(0, 3000)
        p = 0.7 if vis < 5000 and height < 1000 else 0.05
        rows.append((i, 1 if rng.random() < p else 0, rng.uniform(-10, 30), rng.uniform(-15, 20), rng.uniform(0, 15),
                     vis, rng.choice([300.0, 1500.0, None]), rng.uniform(990, 1030), height, rng.uniform(100, 250),
                     2.0, rng.choice(["Approach", "Climb", None]), "Overcast", None, "A", "Small"))
    schema = ("INDEX_NR bigint, INDICATED_DAMAGE bigint, temp_c double, dew_c double, wind_speed_ms double, "
              "visibility_m double, ceiling_m double, slp_hpa double, HEIGHT double, SPEED double, NUM_ENGS double, "
              "PHASE_OF_FLIGHT string, SKY string, PRECIPITATION string, AC_CLASS string, SIZE string")
    df = spark.createDataFrame(rows, schema)
    split = F.when(F.pmod(F.xxhash64("INDEX_NR"), F.lit(100)) < 20, "held_out").otherwise("train")
    df = df.withColumn("label", F.col("INDICATED_DAMAGE").cast("double")).withColumn("split", split)
    model = risk.fit_risk_model(df)
    scored = risk.score(model, df)
    assert risk.held_out_auc(scored) > 0.75
    assert scored.count() == 3000
