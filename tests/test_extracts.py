"""Delimited files are read by their headers, whatever their encoding."""

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aulaspark.sources.delimited import Extract, read_delimited, read_extracts, read_manifest

SCHEMA = StructType([StructField("code", StringType()), StructField("name", StringType()), StructField("n", LongType())])


def put(folder, name, text, encoding="utf-8"):
    (folder / name).write_bytes(text.encode(encoding))
    return str(folder / name)


def test_extracts_of_different_kinds_become_one_table(spark, tmp_path):
    put(tmp_path, "a.csv", 'code,name,n\n01,"Ñandú, ""A""\nsur",5\nNA,"NA",NA\n', "utf-8")
    put(tmp_path, "b.txt", "n;extra;NAME;code\n7;x;Peñón;02\n;y; NA;na\n", "latin-1")
    put(tmp_path, "c.txt", "name\tcode\tn\nÉcole 中\t03\t-1\n", "utf-16-le")
    put(tmp_path, "manifest.csv", 'extract,encoding,separator\na.csv,UTF-8,","\nb.txt,ISO-8859-1,;\nc.txt,UTF-16LE,\t\n')
    extracts = read_manifest(spark, str(tmp_path))
    assert [e[1:] for e in extracts] == [("UTF-8", ","), ("ISO-8859-1", ";"), ("UTF-16LE", "\t")]
    found = read_extracts(spark, extracts, SCHEMA)
    assert found.columns == SCHEMA.names
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("01", 'Ñandú, "A"\nsur', 5), (None, None, None), ("02", "Peñón", 7), ("na", " NA", None), ("03", "École 中", -1),
    ], key=repr)
    assert read_extracts(spark, [], SCHEMA).count() == 0


def test_unusable_extracts_stop_the_job_with_their_name(spark, tmp_path):
    lacking = put(tmp_path, "lacking.csv", "code,n\n1,2\n")
    with pytest.raises(ValueError, match=r"lacking.csv lacks the columns \['name'\]"):
        read_extracts(spark, [Extract(lacking)], SCHEMA)
    for i, value in enumerate(("many", "1.5", "9" * 30)):
        path = put(tmp_path, f"text-{i}.csv", f"code,name,n\n1,x,{value}\n")
        with pytest.raises(Exception, match=f"text-{i}.csv"):
            read_extracts(spark, [Extract(path)], SCHEMA).collect()


def test_files_of_one_folder_must_agree(spark, tmp_path):
    (tmp_path / "f").mkdir()
    put(tmp_path / "f", "1.csv", "name,code,n\nx,1,2\n")
    assert read_delimited(spark, str(tmp_path / "f"), SCHEMA).collect() == [("1", "x", 2)]
    put(tmp_path / "f", "2.csv", "code,name,n\n3,y,4\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, str(tmp_path / "f"), SCHEMA).collect()
