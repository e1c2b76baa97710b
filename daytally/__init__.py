"""Multi-user Spark analytics for habit tracking, time blocking and daily logs."""

from daytally.errors import DataError, ModelError, StoreError
from daytally.period import Period
from daytally.session import build_session

__all__ = ["DataError", "ModelError", "Period", "StoreError", "build_session"]
__version__ = "0.1.0"
