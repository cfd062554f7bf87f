"""Daily product analytics for an app with a news feed and a messenger, on Spark."""

from daybeat.period import ReportPeriod
from daybeat.session import build_session

__all__ = ["ReportPeriod", "build_session"]
