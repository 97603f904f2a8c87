"""Jobs over folders of text and CSV files, on small files that the tests write (all lines are made up)."""

import glob
import os
import random
import wave

import pytest

from kiln.jobs import captions, comments, speech
from kiln.session import checkpoint_dir
from kiln.sources.quoted_csv import all_records, split_records


def write(folder, files):
    for path, content in files.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as file:
            file.write(content.encode())
    return str(folder)


def test_caption_files_align_by_line(spark, tmp_path):
    root = write(
        tmp_path,
        {
            "train/a b+c%41.x.en": "One dog \r\n\r\n Two dogs\rlast",
            "train/a b+c%41.x.de": "Ein Hund\n\nZwei\nletzte\n",
            "test/new.fr": "Un chien\n",
            "test/notes.txt": "not a caption\n",
        },
    )
    found = captions.caption_line_files(spark, root).collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("test", "new", 0, None, None, "Un chien"),
        ("train", "a b+c%41.x", 0, "One dog", "Ein Hund", None),
        ("train", "a b+c%41.x", 1, "", "", None),
        ("train", "a b+c%41.x", 2, "Two dogs", "Zwei", None),
        ("train", "a b+c%41.x", 3, "last", "letzte", None),
    ]


@pytest.mark.parametrize("job", [captions.caption_line_files, captions.caption_unknown_tokens])
def test_uneven_caption_files_fail(spark, tmp_path, job):
    root = write(tmp_path, {"val/a.en": "one\ntwo\n", "val/a.de": ""})
    with pytest.raises(ValueError, match="val/a have between 0 and 2 lines"):
        job(spark, root)


def test_unknown_caption_tokens(spark, tmp_path):
    root = write(tmp_path, {"train/a.en": "A dog runs.", "test/b.en": "a Dog runs, runs. Dog\n", "test/b.de": "\n", "test/c.fr": "x"})
    found = sorted(map(tuple, captions.caption_unknown_tokens(spark, root).collect()))
    assert found == [("test", "de", 0, 0, 0, None), ("test", "en", 7, 4, 3, 4 / 7), ("train", "en", 4, 0, 0, 0.0)]


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ("", []),
        ("a,b\n", [["a", "b"]]),
        ("a,\n\n,b", [["a", ""], [], ["", "b"]]),
        ('"x, ""y""\nz",1,more\n""\n', [['x, "y"\nz', "1", "more"], [""]]),
        (' "a" ,b\\,c\r\n', [[' "a" ', "b\\", "c\r"]]),
        ('"open,1\nnext,2', [['"open', "1"], ["next", "2"]]),
    ],
)
def test_split_records(text, records):
    assert list(split_records(text)) == records


def test_files_cut_anywhere_give_the_same_records(spark, tmp_path):
    draw = random.Random(7)
    marks = ['"', '""', ",", "\n", "a", "é", "\r", ' "', '",', '\n"', '"\n', '"x""y\nz"']
    texts = {f"{i}.csv": "".join(draw.choices(marks, k=draw.randint(0, 50))) for i in range(60)}
    root = write(tmp_path, texts)
    kept = {k: spark.conf.get(k, None) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for size in (3, 11):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            found = {}
            for row in all_records(spark, root).collect():
                found.setdefault(os.path.basename(row.file), {})[row.number] = row.fields
            assert found == {name: dict(enumerate(records)) for name, text in texts.items() if (records := list(split_records(text)))}
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def test_comment_csv_keeps_short_records_apart(spark, tmp_path):
    root = write(tmp_path, {"x/a.csv": 'Comment,Sentiment\n"good, really",2.0,extra\n\nalone\n,\n', "x/empty.csv": ""})
    found = comments.labelled_comment_csv(spark, root).orderBy("row_index").collect()
    assert [tuple(r) for r in found] == [
        ("x/a.csv", 0, 3, "good, really", "2.0", None),
        ("x/a.csv", 1, 0, None, None, []),
        ("x/a.csv", 2, 1, None, None, ["alone"]),
        ("x/a.csv", 3, 2, "", "", None),
    ]


def report(spark, job, name):
    """The latest report ``name`` that ``job`` wrote."""
    runs = glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/runs/{job}-*/{name}")
    return sorted(map(tuple, spark.read.parquet(max(runs, key=os.path.getmtime)).collect()))


def test_rejected_clips_are_reported(spark, tmp_path):
    root = write(tmp_path, {"a/empty.wav": "", "a/short.wav": "RIFF0000", "a/notes.txt": "x"})
    with wave.open(f"{root}/a/stereo.wav", "wb") as clip:
        clip.setparams((2, 2, 8000, 0, "NONE", ""))
        clip.writeframes(bytes(40))
    assert [(r.path, r.length) for r in speech.speech_folder_scan(spark, root).collect()] == [("a/stereo.wav", 84)]
    assert report(spark, "speech_folder_scan", "rejected") == [("a/empty.wav", "empty"), ("a/notes.txt", "not_wav"), ("a/short.wav", "unreadable")]
