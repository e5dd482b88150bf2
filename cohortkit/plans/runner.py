"""Run a job's stages in order, checkpointing progress so that the job can be resumed."""

import logging
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortkit.sources.folder import Folder

_log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A stage whose `run` takes the previous stage's stored output and overwrites table `output`.

    `parameters` describes the settings that the stage itself depends on. A stage that already
    computes row counts can report them after it runs through `rows_in` and `rows_out`, which
    avoids rescanning its tables for the checkpoint.
    """

    name: str
    output: str
    run: Callable[[DataFrame], object]
    parameters: str = ""
    rows_in: Callable[[], int] | None = None
    rows_out: Callable[[], int] | None = None


class StageRecord(NamedTuple):
    """Row counts and attempt number for a completed stage."""

    stage_no: int
    stage: str
    attempt: int
    rows_in: int
    rows_out: int


class StageFailedError(RuntimeError):
    """A stage failed, and no later stage was started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


class MissingTableError(FileNotFoundError):
    """The stored output of an upstream stage is missing or incomplete."""


def run_stages(
    read_input: Callable[[], DataFrame],
    stages: Sequence[Stage],
    out: Folder,
    parameters: str,
    resume: bool = False,
) -> list[StageRecord]:
    """Run the stages in order, stopping at the first failure.

    A stage is complete once it is checkpointed, which happens after all its output is written.
    With `resume`, stages completed by a previous attempt with the same `parameters` are skipped,
    up to the first whose own parameters have changed or whose output is missing.
    """
    progress_folder = out.subfolder("progress")
    checkpoint = progress_folder.latest_version() if resume else None
    attempt, records = 1, []
    if checkpoint and checkpoint["parameters"] == parameters:
        attempt = checkpoint["attempt"] + 1
        reusable_stages = takewhile(
            lambda s: checkpoint["stages"].get(s.name) == s.parameters
            and _has_success_marker(s, out),
            stages,
        )
        records = [
            StageRecord(**record)
            for record, _ in zip(checkpoint["finished"], reusable_stages)
        ]

    def save_checkpoint() -> None:
        progress_folder.publish_version(
            {
                "parameters": parameters,
                "stages": {stage.name: stage.parameters for stage in stages},
                "attempt": attempt,
                "finished": [record._asdict() for record in records],
            }
        )

    # Invalidate any records that previous attempts left for the remaining stages.
    save_checkpoint()
    df = out.read_table(stages[len(records) - 1].output) if records else None
    for stage in stages[len(records) :]:
        try:
            df = read_input() if df is None else df
            stage.run(df)
            rows_in = records[-1].rows_out if records else (stage.rows_in or df.count)()
            df = out.read_table(stage.output)
            rows_out = (stage.rows_out or df.count)()
        except Exception as error:
            raise StageFailedError(stage.name, error) from error
        records.append(
            StageRecord(len(records) + 1, stage.name, attempt, rows_in, rows_out)
        )
        save_checkpoint()
        _log.info(
            "Stage %s finished: %d rows in, %d out", stage.name, rows_in, rows_out
        )
    return records


def run_one_stage(
    read_input: Callable[[], DataFrame],
    stages: Sequence[Stage],
    stage_name: str,
    out: Folder,
) -> DataFrame:
    """Run only `stage_name` on the previous stage's stored output and return the result.

    Invalidates the checkpoint for this stage and all downstream stages, so resuming reruns them.
    """
    stage_names = [stage.name for stage in stages]
    if stage_name not in stage_names:
        raise ValueError(
            f"There is no stage '{stage_name}', only {', '.join(stage_names)}"
        )
    stage_index = stage_names.index(stage_name)
    previous_stage = stages[stage_index - 1] if stage_index else None
    if previous_stage and not _has_success_marker(previous_stage, out):
        raise MissingTableError(
            f"Stage '{stage_name}' needs the table '{previous_stage.output}' in {out.location};"
            f" run the stage '{previous_stage.name}' first"
        )
    progress_folder = out.subfolder("progress")
    if checkpoint := progress_folder.latest_version():
        progress_folder.publish_version(
            {**checkpoint, "finished": checkpoint["finished"][:stage_index]}
        )
    try:
        stages[stage_index].run(
            out.read_table(previous_stage.output) if previous_stage else read_input()
        )
    except Exception as error:
        raise StageFailedError(stage_name, error) from error
    return out.read_table(stages[stage_index].output)


def _has_success_marker(stage: Stage, out: Folder) -> bool:
    return out.exists(f"{stage.output}/_SUCCESS")
