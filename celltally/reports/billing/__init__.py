"""Revenue, settlement and billing audit reports."""
