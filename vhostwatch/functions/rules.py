"""Rule constants: the values that decide every finding.

Patterns are Java regular expressions as Spark evaluates them. The shell tools
the rules were first written for match within one line, so classes that could
cross a line end exclude ``\\n``, and ``(?d)`` (Unix lines) is used where ``.``
must match anything but ``\\n``.
"""

# --- HTTP compliance -------------------------------------------------------

# Request paths every site is probed on, in probe order.
DEFAULT_PATHS = ("/", "/wp-login.php", "/wp-admin/", "/wp-admin/admin-ajax.php",
                 "/shop/", "/cart/", "/checkout/", "/my-account/")
# Pages that may be cached; they only need some Cache-Control header.
PUBLIC_PATHS = ("/", "/shop/")
# Pages that must forbid caching (Linux rule set).
SENSITIVE_PATHS = ("/wp-login.php", "/wp-admin/", "/wp-admin/admin-ajax.php",
                   "/cart/", "/checkout/", "/my-account/")
# The single POST request of the audit.
POST_PATH = "/wp-admin/admin-ajax.php"
# Security headers a response should carry, lower case, in report order.
RECOMMENDED_HEADERS = ("x-frame-options", "x-content-type-options",
                       "strict-transport-security", "content-security-policy",
                       "referrer-policy", "permissions-policy")
# Cache-Control directives a sensitive page must carry, in report order.
NO_CACHE_DIRECTIVES = ("no-store", "no-cache", "private")

# A Server banner that reveals a version or platform.
SERVER_LEAK = r"(?i)[0-9]+\.[0-9]+|ubuntu|debian|centos|fedora|win|microsoft|php"
# Cookie attribute tests, applied to the whole Set-Cookie line.
COOKIE_HTTPONLY = r"(?i)httponly"
COOKIE_SECURE = r"(?i); *secure"
COOKIE_SAMESITE = r"(?i)samesite"
# A cookie written from page script.
JS_WRITE = r"(?i)document\.cookie[ \t\r\f\x0B]*=[^;<\n]{5,150}"
# Script sources referenced by a page; group 1 is the URL.
SCRIPT_SRC = r"""(?i)src=['"]([^'"\n]*\.js[^'"\n]*)['"]"""
# The Sourcebuster tracker, and its secure-cookie configuration.
SBJS = r"(?i)sourcebuster|sbjs"
SBJS_SECURE = (r"""(?i)Sbjs\.init[ \t]*\([ \t]*\{[^}\n]*secure[ \t]*:[ \t]*true"""
               r"""|["']secure["'][ \t]*:[ \t]*true""")
# Body lines that only mention the form-tracker cookie in markup or comments.
WPF_IGNORE = r"(?i)src=|/\*|<!--"
WPF_COOKIE = "_wpfuuid"
WPF_SCRIPT = "wpforms-tracking"
# Pages shorter than this (after trailing line ends) are not inspected.
MIN_PAGE_CHARS = 500
# Cookie writes graded per page, and the detail length kept per write.
MAX_JS_WRITES = 20
JS_DETAIL_CHARS = 120
# Bytes of a referenced script searched for the tracker configuration.
MAX_SCRIPT_BYTES = 100_000

# Windows rule set: fewer cookie and sensitive paths, fewer leak tokens.
WINDOWS_COOKIE_PATHS = ("/wp-login.php", "/checkout/", "/cart/", "/my-account/")
WINDOWS_SENSITIVE_PATHS = ("/wp-login.php", "/wp-admin/", "/cart/", "/checkout/",
                           "/my-account/")
WINDOWS_SERVER_LEAK = r"(?i)[0-9]+\.[0-9]+|ubuntu|debian|centos|win|microsoft"
WINDOWS_COOKIE_SECURE = r"(?i)secure"

# --- Compromise scan -------------------------------------------------------

# Root of the per-domain vhost trees.
VHOSTS_ROOT = "/var/www/vhosts"
# A wp-config.php under one of these folders is not a site.
SITE_EXCLUDE = r"/(wp-admin|wp-includes|\.cache|cache|backup[^/]*)/"
# Plugins hit by the supply-chain compromise, in published order.
SLUGS = (
    "accordion-and-accordion-slider", "album-and-image-gallery-plus-lightbox",
    "audio-player-with-playlist-ultimate", "blog-designer-for-post-and-widget",
    "countdown-timer-ultimate", "featured-post-creative", "footer-mega-grid-columns",
    "hero-banner-ultimate", "html5-videogallery-plus-player",
    "meta-slider-and-carousel-with-lightbox", "popup-anything-on-click",
    "portfolio-and-projects", "post-category-image-with-grid-and-slider",
    "post-grid-and-filter-ultimate", "preloader-for-website",
    "product-categories-designs-for-woocommerce", "sp-faq",
    "sliderspack-all-in-one-image-sliders", "sp-news-and-widget",
    "styles-for-wp-pagenavi-addon", "ticker-ultimate", "timeline-and-history-slider",
    "woo-product-slider-and-carousel-with-category", "wp-blog-and-widgets",
    "wp-featured-content-and-slider", "wp-logo-showcase-responsive-slider-slider",
    "wp-responsive-recent-post-slider", "wp-slick-slider-and-image-carousel",
    "wp-team-showcase-and-slider", "wp-testimonial-with-widget",
    "wp-trending-post-slider-and-widget",
)
# Releases from the first up to, but not including, the second carry the backdoor.
FIRST_HIJACKED, FIRST_PATCHED = "2.6.7", "2.6.9.1"
# The backdoor module folder inside an affected plugin, and its admin class.
MODULE_DIR = "wpos-analytics"
MODULE_CLASS = "class-anylc-admin.php"
# Code signatures of the backdoor (regular expressions; dots match any character).
SIGNATURES = ("fetch_ver_info", "version_info_clean", "wpos_analytics_anl",
              "Plugin Wpos Analytics Data Starts", "analytics.essentialplugin.com")
# The dropper file placed in a site root (core's file is wp-comments-post.php).
DROPPER_NAME = "wp-comments-posts.php"
# wp-config.php infection signs.
CONFIG_SIZE_LIMIT = 8000
C2_DOMAIN = "essentialplugin.com"
CHAIN_C2 = r"(?i)eth_call|ethereum|smart[^\n]?contract"
LOADER_MARKERS = ("wpos_analytics_anl", "wpos-analytics")
PLUGINS_SEGMENT = "/wp-content/plugins/"

# --- Retention -------------------------------------------------------------

# Backup archives: anything below a site's wordpress-backups folder.
BACKUP_PATH = r"^/var/www/vhosts/[^/.][^/]*/wordpress-backups/"
# The backup folder itself or anything below it.
BACKUP_DIR = r"^/var/www/vhosts/[^/.][^/]*/wordpress-backups(/|$)"
DEFAULT_RETENTION_DAYS = 365
WHAT_IF_DAYS = (30, 90, 180, 365, 730)

# --- Database snapshots ----------------------------------------------------

# System databases under the Linux rules (case-sensitive, partly substrings).
SYSTEM_DB = r"^Database|information_schema|performance_schema|phpmyadmin|^mysql$|^sys$"
# System databases under the Windows rules (exact names, any case).
WINDOWS_SYSTEM_DBS = ("information_schema", "performance_schema", "phpmyadmin", "mysql", "sys")
# The Windows job's own list file, never an orphan.
WINDOWS_DB_LIST = "db_list"
DUMP_SUFFIX = ".sql"

# --- Setting monitor -------------------------------------------------------

ENABLED, DISABLED = "enabled", "disabled"
ALERT, RESOLVED = "ALERT", "RESOLVED"
# Local part of the default sender mailbox at the watched domain.
MONITOR_MAILBOX = "aspnet-monitor"
