"""Exceptions for expected job failures."""


class PlannerError(Exception):
    """Base class for all errors raised by this package."""


class SchemaError(PlannerError):
    """An input table is missing a declared column or has a column type mismatch."""


class SettingsError(PlannerError):
    """A required setting is missing, duplicated or empty."""


class StateError(PlannerError):
    """The requested operation is invalid for the current state of the stored tables."""


class FeedError(PlannerError):
    """A feed has no valid layout, or its files do not match the layout."""


class StepFailed(PlannerError):
    """A step of the weekly cycle failed. Earlier steps remain published."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step} failed: {type(cause).__name__}: {cause}")
        self.step = step
