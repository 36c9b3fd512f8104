import json

import pytest

from starloom.cli import main
from starloom.runtime.files import SharedPath
from starloom.runtime.scratch import (
    CHECKPOINT_SETTING,
    ScratchScope,
    materialize,
    release,
    allocate_scratch_folder,
)
from starloom.runtime.session import run_in_parallel, memoize_action


def test_materialize_writes_to_session_checkpoint_dir(spark, scratch_root):
    assert all(
        str(scratch_root) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_releases_all_but_retained_results(spark, scratch_root):
    with ScratchScope() as scope:
        first_df, second_df = run_in_parallel(
            spark, [lambda: materialize(spark.range(2))] * 2
        )
        retained_df = scope.keep(first_df.union(second_df))
    assert retained_df.count() == 4 and len([*scratch_root.glob("*/*")]) == 1
    release(retained_df)
    assert not [*scratch_root.glob("*/*")]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert allocate_scratch_folder(spark, "trial").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        allocate_scratch_folder(spark, "trial")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "a folder" / "note"))
    path.create_text("é")
    with pytest.raises(FileExistsError):
        path.create_text("other")
    assert path.read_text() == "é"


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    memoized_action = memoize_action(lambda: results.append(spark.range(5).count()))
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0, memoized_action, memoized_action])
    assert results == [5]


def test_cli_refreshes_table_and_saves_query_result(shop, tmp_path, capsys):
    path_args = ["--source", shop.folder, "--warehouse", str(tmp_path / "my warehouse")]
    main(["refresh", *path_args, "--table", "dim_order_channel"])
    assert "|dim_order_channel  |2 " in capsys.readouterr().out
    query = "SELECT *, null AS note FROM dim_order_channel WHERE channel_name = :name"
    main(
        [
            "sql",
            *path_args,
            query,
            "--set",
            "name=Online",
            "--json",
            "--save",
            str(tmp_path / "answer"),
        ]
    )
    (output_file,) = (tmp_path / "answer").glob("part-*")
    assert json.loads(output_file.read_text()) == {
        "order_channel_key": 1,
        "channel_name": "Online",
        "note": None,
    }


def test_cli_reports_usage_errors(shop, tmp_path):
    path_args = ["--source", shop.folder, "--warehouse", str(tmp_path)]
    with pytest.raises(SystemExit, match="fact_online_sales is not stored"):
        main(["run", "sales_summary", *path_args])
    with pytest.raises(SystemExit, match="there is no warehouse at"):
        main(["status", "--warehouse", str(tmp_path)])
    with pytest.raises(SystemExit, match="cost_timeline takes no warehouse_dir"):
        main(["run", "cost_timeline", *path_args])
