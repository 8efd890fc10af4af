from quarry.session import checkpoint_dir, new_output_path


def test_output_folders_are_fresh_and_below_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a, b = new_output_path(spark, "job"), new_output_path(spark, "job")
    assert a != b and a.startswith(base + "/quarry/job-") and b.startswith(base + "/quarry/job-")
