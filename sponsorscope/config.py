"""Parameters of the scoring rules and of the applicant profile.

All values are plain frozen dataclasses so that they become literals in the
Spark plan (constant folding) instead of joins or broadcast variables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Windows:
    """Analysis windows.

    ``as_of`` fixes the latest complete filing fiscal year; petitions end at a
    fixed fiscal year because the public petition files lag the filings.
    """

    as_of: dt.date = dt.date(2026, 6, 1)
    years: int = 4
    petition_end_fy: int = 2023
    post_regime_fy: int = 2025

    def latest_filing_fy(self) -> int:
        return self.as_of.year if self.as_of.month >= 10 else self.as_of.year - 1

    def filing_years(self) -> tuple[int, int]:
        last = self.latest_filing_fy()
        return last - self.years + 1, last

    def petition_years(self) -> tuple[int, int]:
        return self.petition_end_fy - self.years + 1, self.petition_end_fy


@dataclass(frozen=True)
class Rules:
    """Scoring rules shared by every applicant."""

    # Industry codes of IT staffing and consulting.
    staffing_naics: tuple[int, ...] = (541512, 541513, 541519)
    staffing_level1_share: float = 0.5
    staffing_min_filings: int = 100
    staffing_penalty: float = 0.7
    missing_rate: float = 0.5
    approvals_full_credit_exempt: int = 3
    approvals_full_credit_subject: int = 10
    base_lottery_rate: float = 0.353
    # Lottery selection rate by wage level 1..4 under the wage-weighted lottery.
    lottery_rate_by_level: tuple[float, float, float, float] = (0.17, 0.34, 0.51, 0.68)
    demand_constant: float = 0.5
    auto_accept_score: float = 95.0
    review_score: float = 85.0
    red_flag_min_filings: int = 100
    red_flag_low_rate: float = 0.6
    red_flag_level1_share: float = 0.5


# Target occupations (SOC code, weight) and metros (CBSA code, weight) of the
# default applicant profile.
DEFAULT_SOC_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("15-2031", 1.0),
    ("15-2041", 1.0),
    ("19-3011", 0.9),
    ("13-1111", 0.85),
    ("13-2051", 0.85),
    ("13-1041", 0.7),
    ("13-1161", 0.65),
    ("11-9151", 0.6),
    ("19-3022", 0.55),
    ("19-3094", 0.5),
)
DEFAULT_METRO_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("47900", 1.0),
    ("35620", 0.8),
    ("14460", 0.75),
    ("42660", 0.65),
    ("41860", 0.6),
    ("41940", 0.6),
)
# Degree (CIP) codes that count as STEM for the optional practical-training extension.
STEM_CIP_CODES: tuple[str, ...] = ("45.0603", "30.4901", "30.7001", "30.7101", "30.7102", "30.7104")


@dataclass(frozen=True)
class Profile:
    """The applicant: targets, weights and filter gates."""

    soc_weights: tuple[tuple[str, float], ...] = DEFAULT_SOC_WEIGHTS
    metro_weights: tuple[tuple[str, float], ...] = DEFAULT_METRO_WEIGHTS
    degree_cip: str = "45.0901"
    # None means "exempt only unless the degree is STEM".
    cap_exempt_only: bool | None = None
    exclude_staffing: bool = True
    min_wage: float = 75000.0
    min_evidence_tier: str = "MEDIUM"
    weight_realism: float = 0.45
    weight_fit: float = 0.20
    weight_wage: float = 0.15
    weight_metro: float = 0.10
    weight_demand: float = 0.10
    weight_layoff: float = 0.25
    top_k: int = 500

    @property
    def target_socs(self) -> list[str]:
        return [s for s, _ in self.soc_weights]

    @property
    def target_metros(self) -> list[str]:
        return [m for m, _ in self.metro_weights]

    def exempt_only(self) -> bool:
        if self.cap_exempt_only is not None:
            return self.cap_exempt_only
        return self.degree_cip not in STEM_CIP_CODES


@dataclass(frozen=True)
class Settings:
    """Everything a refresh needs besides its data."""

    windows: Windows = field(default_factory=Windows)
    rules: Rules = field(default_factory=Rules)
    profile: Profile = field(default_factory=Profile)
    # Read occupation codes such as 15-1252.00 as 15-1252, so that they meet targets and market wages.
    canonical_soc: bool = False


DEFAULT = Settings()
