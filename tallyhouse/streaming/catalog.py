"""Registry of streaming jobs by name and the tables they maintain."""

from tallyhouse.streaming.fraud import FraudAlerts, ModelScoring, ScoreWriteback
from tallyhouse.streaming.orphans import OrphanRelease
from tallyhouse.streaming.quality import DAILY_QUALITY, DailyQuality, FeedGovernance
from tallyhouse.streaming.volume import MONTHLY_VOLUME, MonthlyVolume

STREAM_JOBS = {
    job.name: job
    for job in (
        FeedGovernance,
        DailyQuality,
        MonthlyVolume,
        FraudAlerts,
        ModelScoring,
        ScoreWriteback,
        OrphanRelease,
    )
}

STREAM_TABLES = (
    DAILY_QUALITY,
    MONTHLY_VOLUME,
    *(table for job in STREAM_JOBS.values() for table in job.logs),
)
