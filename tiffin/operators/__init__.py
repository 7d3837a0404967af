"""Business rules implemented as DataFrame transformations. The jobs handle reading and publishing."""
