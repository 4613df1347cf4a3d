"""The checkpoint directory used to restart a job."""

from kerbstream.storage import SharedPath

# Job status markers that must persist across runs.
SINGLE_BATCH = "single-batch"
END_OF_INPUT = "end-of-input"
FINISHED = "finished"


class Checkpoint:
    """Holds Spark's streaming checkpoint, the state tables, and a subdirectory with a marker file per recorded status."""

    def __init__(self, checkpoint_dir: SharedPath):
        self.folder = checkpoint_dir
        self.stream = checkpoint_dir / "stream"

    def is_new(self) -> bool:
        return not self.folder.names()

    def knows(self, marker: str) -> bool:
        return (self.folder / marker / "true").exists()

    def record(self, marker: str) -> None:
        if not self.knows(marker):
            temp_path = (self.folder / marker).draft()
            temp_path.write_text(f"{marker}\n")
            temp_path.rename(self.folder / marker / "true")

    def last_started_batch(self) -> int | None:
        return self._last_batch("offsets")

    def last_finished_batch(self) -> int | None:
        return self._last_batch("commits")

    def _last_batch(self, log_name: str) -> int | None:
        return max(
            (
                int(name)
                for name in (self.stream / log_name).names()
                if name.isdecimal()
            ),
            default=None,
        )
