"""Read, publish and dump tables."""
