"""A test network whose tables are too large to broadcast at ``BROADCAST_THRESHOLD_BYTES``."""

from tests.tables import make_ride, make_rider

BROADCAST_THRESHOLD_BYTES = 8000


def generate_rides() -> list[dict]:
    """Generate rides, some of which have no matching subscription or lock."""
    return [
        make_ride(
            n,
            "2021-03-01 10:00",
            subscriptionid=n,
            startlockid=n * 3 % 2100,
            endlockid=n or None,
        )
        for n in range(2100)
    ]


def generate_locks() -> list[dict]:
    """Generate locks for the two stations of the small network."""
    return [{"lockid": n, "stationid": 1 + n // 1000} for n in range(2000)]


def generate_subscribers() -> dict[str, list[dict]]:
    """Generate riders with two subscriptions each, plus some subscriptions of unknown users."""
    subscriptions = [{"subscriptionid": n, "userid": n % 1000} for n in range(2000)]
    return {
        "riders": [make_rider(n) for n in range(990)],
        "subscriptions": subscriptions,
    }
