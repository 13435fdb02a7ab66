"""Helpers for encoding and decoding JPEG files with the JVM's ImageIO codec."""

from tests.support.pictures import decode_png, encode_png

_METADATA_FORMAT = "javax_imageio_jpeg_image_1.0"


def encode_jpeg(spark, samples, sampling=(2, 2), restart_interval=0, progressive=False):
    jvm = spark._jvm
    image = _read_image(
        jvm, encode_png(samples, colour=2 if samples.shape[2] == 3 else 0)
    )
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    write_param = _invoke_method(spark, "ImageWriter", writer, "getDefaultWriteParam")
    if progressive:
        write_param.setProgressiveMode(jvm.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    image_type = jvm.javax.imageio.ImageTypeSpecifier.createFromRenderedImage(image)
    metadata = _invoke_method(
        spark, "ImageWriter", writer, "getDefaultImageMetadata", image_type, write_param
    )
    tree = _invoke_method(
        spark, "metadata.IIOMetadata", metadata, "getAsTree", _METADATA_FORMAT
    )
    luma = tree.getElementsByTagName("componentSpec").item(0)
    luma.setAttribute("HsamplingFactor", str(sampling[0]))
    luma.setAttribute("VsamplingFactor", str(sampling[1]))
    if restart_interval:
        marker = jvm.javax.imageio.metadata.IIOMetadataNode("dri")
        marker.setAttribute("interval", str(restart_interval))
        tree.getElementsByTagName("markerSequence").item(0).appendChild(marker)
    _invoke_method(
        spark, "metadata.IIOMetadata", metadata, "setFromTree", _METADATA_FORMAT, tree
    )

    sink = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(sink)
    _invoke_method(spark, "ImageWriter", writer, "setOutput", stream)
    iio_image = jvm.javax.imageio.IIOImage(image, None, metadata)
    _invoke_method(spark, "ImageWriter", writer, "write", None, iio_image, write_param)
    stream.close()
    return bytes(sink.toByteArray())


def decode_jpeg(spark, content):
    """Return RGB pixels, or None if the JPEG start (SOI) or end (EOI) marker is missing."""
    if not content or content[:2] != b"\xff\xd8" or content[-2:] != b"\xff\xd9":
        return None
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.javax.imageio.ImageIO.write(
        _read_image(spark._jvm, content), "png", sink
    )
    return decode_png(bytes(sink.toByteArray()))


def _read_image(jvm, content):
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))


def _invoke_method(spark, base_class, target, method_name, *args):
    """Invoke a method via the public base class, since the codec's classes are closed to reflection."""
    jvm = spark._jvm
    methods = jvm.java.lang.Class.forName(f"javax.imageio.{base_class}").getMethods()
    overloads = (method for method in methods if method.getName() == method_name)
    (method,) = (
        method for method in overloads if method.getParameterCount() == len(args)
    )
    java_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(args))
    for index, arg in enumerate(args):
        java_args[index] = arg
    return method.invoke(target, java_args)
