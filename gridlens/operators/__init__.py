"""DataFrame operators over interval readings: series, daily, profiles, signatures, features."""
