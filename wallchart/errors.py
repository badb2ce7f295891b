"""Errors that a caller can act on."""


class WallchartError(ValueError):
    """A job was rejected without making any changes."""


class NoTournamentError(WallchartError):
    """The job needs a current tournament and none has been started."""

    def __init__(self) -> None:
        super().__init__("No tournament exists yet; start one first.")


class ByesExhaustedError(WallchartError):
    """A tournament with an odd number of players cannot be paired because every player has already had a bye."""

    def __init__(self) -> None:
        super().__init__("No possible bye player found.")


class PlayersInUseError(WallchartError):
    """Players cannot be deleted while a stored match references any of them."""

    def __init__(self) -> None:
        super().__init__(
            "Stored matches still name some players; delete the matches first."
        )


class StoreError(WallchartError):
    """The store is missing or in an invalid state for the job."""


class ConcurrentWriteError(StoreError):
    """Another job committed first. It is safe to retry this job."""


class SnapshotError(WallchartError):
    """The source database kept changing while the snapshot was being taken."""
