"""Tests for the per-iteration cost of fitting the price models."""

from earnmark.models.prices import expected_amount_model, rep_price_effects


def test_price_fit_iterations_do_not_rescan_pairs(spark, folders, stored_steps):
    rep_price_effects(spark, folders["small"])
    pair_files = stored_steps[0].files_written
    iterations = [
        index for index, step in enumerate(stored_steps) if "image" in step.columns
    ]
    assert len(iterations) > 1
    assert not any(
        step.files_read & pair_files or "Broadcast" in step.plan
        for step in stored_steps[iterations[0] :]
    )


def test_amount_model_iterations_do_not_materialize_per_product_data(
    spark, folders, stored_steps
):
    scored_df = expected_amount_model(spark, folders["small"])
    iterations = [
        index for index, step in enumerate(stored_steps) if "image" in step.columns
    ]
    assert len(iterations) > 1
    assert not any(
        "product_id" in step.columns
        for step in stored_steps[iterations[0] : iterations[-1]]
    )
    assert all(
        name.endswith(".zstd.parquet")
        for name in (*stored_steps[0].files_written, *scored_df.inputFiles())
    )
