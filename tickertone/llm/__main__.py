"""Run a training-data job from the command line: ``python -m tickertone.llm JOB DATA_DIR [name=value ...]``."""

from tickertone import cli, llm

cli.main(package=llm)
