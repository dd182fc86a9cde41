from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks to avoid flaky tests under load.
settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
