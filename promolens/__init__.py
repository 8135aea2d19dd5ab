"""promolens: marketing-analytics reports on Spark.

Cleans five raw marketing exports (email sends, paid ads, organic social
posts, purchases and the customer master) into typed tables and answers
channel, journey, campaign, segment, trend, discount, saturation and
message-fatigue questions as DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
