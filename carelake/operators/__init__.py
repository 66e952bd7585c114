"""The platform's business rules, implemented as DataFrame transformations."""
