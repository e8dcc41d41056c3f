"""Contact and shared-device graph analytics, implemented as joins over edge tables."""
