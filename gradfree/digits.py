"""Dimensions and split names for the handwritten-digit datasets."""

IMAGE_SIDE = 28
IMAGE_PIXELS = IMAGE_SIDE * IMAGE_SIDE
MAX_PIXEL_VALUE = 255.0
PEN_FEATURES = 16
N_DIGITS = 10

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
