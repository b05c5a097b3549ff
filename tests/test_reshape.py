"""Small DataFrame steps: level reshape and renames."""

import pytest

from tallyspark.operators.reshape import rename_upload_column, unpivot_levels


def test_unpivot_keeps_null_names(spark):
    df = spark.createDataFrame([("a", "x", None, "z", "z")], "id string, l1 string, l2 string, l3 string, l4 string")
    rows = unpivot_levels(df, ["l1", "l2", "l3", "l4"], ids=["id"]).collect()
    assert [(r.category_level, r.category_name) for r in rows] == [("level_1", "x"), ("level_2", None), ("level_3", "z"), ("level_4", "z")]
    with pytest.raises(ValueError):
        unpivot_levels(df, ["l1", "l2"], ids=["id"])


def test_upload_rename(spark):
    df = spark.createDataFrame([(5,)], "ul_kbyte bigint")
    renamed = rename_upload_column(df)
    assert renamed.columns == ["ul_byte"] and renamed.first().ul_byte == 5
    assert rename_upload_column(renamed).columns == ["ul_byte"]
    with pytest.raises(ValueError):
        rename_upload_column(spark.createDataFrame([(1, 2)], "ul_kbyte bigint, ul_byte bigint"))
