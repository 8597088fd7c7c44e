"""Models for segmentation, next-year outlook, specialty from drug mix and drug recommendations."""
