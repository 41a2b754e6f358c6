"""Drive reliability metrics: failure rates by various dimensions, their uncertainty, and survival analysis."""
