"""Build, publish and analyse flashcard study logs with Spark."""

__version__ = "0.1.0"
