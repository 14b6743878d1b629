"""Settings shared by the jobs."""

from dataclasses import dataclass
from datetime import date

# Jobs never read the system clock, so runs are reproducible. This date is used when ``as_of``
# is omitted; the CLI passes today's date instead.
DEFAULT_AS_OF = date(2000, 3, 14)


@dataclass(frozen=True)
class MailSettings:
    """Email settings shared by all alerts.

    Each alert is a single message containing all of its rows. If they exceed ``max_body_bytes``, the
    job fails with an error identifying the alert. Spark cannot store a value of 2 GB or more.
    """

    environment: str = "DEV"
    sender: str = "data-quality@example.com"
    dashboard_url: str = "https://dashboard.example.com/data-quality"
    team: str = "Data Quality"
    contact: str = "data-quality-help@example.com"
    max_body_bytes: int = 1 << 30


DEFAULT_MAIL = MailSettings()
