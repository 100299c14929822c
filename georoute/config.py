"""Deployment parameters of the routing jobs, with the defaults of a standard setup."""

from __future__ import annotations

from dataclasses import dataclass, field

# Mirror sites: lower-case ISO 3166 two-letter codes of the countries that host a mirror.
DEFAULT_SITES = ("de", "se", "cz", "au", "hk", "fr", "us", "gb", "nl")

# Backend label renames applied to whole labels: Great Britain is served as UK, the
# Netherlands as EU.
DEFAULT_ALIASES = {"GB": "UK", "NL": "EU"}

# Opt-in continent fallback: continent code to backend label.
DEFAULT_CONTINENT_BACKENDS = {"EU": "EU", "AS": "HK", "OC": "AU", "NA": "US"}

# Mirror-list host handling: the origin's first label is skipped, codes are renamed.
DEFAULT_SKIP_CODES = ("download",)
DEFAULT_CODE_RENAMES = {"us-east": "us"}

CHALLENGE_PREFIX = "/.well-known/acme-challenge/"
CHALLENGE_POOL = "letsencrypt-backend"
CHALLENGE_SERVER = "letsencrypt"
DEFAULT_POOL = "default"
ORIGIN_SERVER = "download"


@dataclass(frozen=True)
class PoolConfig:
    """Pool layout: weights and check intervals of home and foreign mirrors, and the origin."""

    domain: str = "example.org"
    origin_host: str = "download.example.org"
    origin_ipv4: str = "203.0.113.80"
    origin_ipv6: str = "2001:db8:f00::80"
    challenge_address: str = "127.0.0.1"
    home_weight: int = 256
    home_interval_s: int = 10
    away_weight: int = 2
    away_interval_s: int = 120
    origin_weight: int = 1
    port: int = 80


@dataclass(frozen=True)
class HealthConfig:
    """Freshness and debounce settings of the mirror checks."""

    max_age_s: int = 86_400
    fall: int = 3
    rise: int = 2
    mirror_ttl_s: int = 60
    origin_ttl_s: int = 216_000
    origin_server: str = "global"
    gap_s: int = 1_800


@dataclass(frozen=True)
class MapConfig:
    """Sites and label aliases of the prefix map."""

    sites: tuple[str, ...] = DEFAULT_SITES
    aliases: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_ALIASES))
