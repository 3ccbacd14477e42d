"""The command-line entry: job listing and parameter conversion."""

import datetime as dt

import pytest

from tunesmith import jobs as library
from tunesmith.__main__ import available, converted


def test_every_job_with_spark_and_folder_is_listed():
    jobs = available()
    assert {"top_listeners", "lake_etl", "keyed_etl", "sessionize_by_gap"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)
    assert "middle_value" not in jobs


def test_parameters_are_converted():
    assert converted(library.busiest_hours, {"k": "5"}) == {"k": 5}
    assert converted(library.stratified_play_sample, {"fraction": "0.25"}) == {"fraction": 0.25}
    assert converted(library.plays_per_user, {"start": "2018-11-01"}) == {"start": dt.date(2018, 11, 1)}
    # A title that looks like a number stays a title.
    assert converted(library.song_listeners, {"title": "1999"}) == {"title": "1999"}
    with pytest.raises(SystemExit):
        converted(library.busiest_hours, {"size": "5"})
