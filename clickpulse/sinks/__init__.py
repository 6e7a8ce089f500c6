"""Writers: lines published to the click topic, and the serving tables written per micro-batch."""
